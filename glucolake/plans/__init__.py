"""Batch jobs that connect operators to their input and output locations.

Every job commits its output atomically and is safe to rerun after an interruption.
"""
