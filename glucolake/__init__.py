"""Glucose-sensor and insulin-pump history on Spark: plan downloads, merge exports and build reports."""

from glucolake.settings import Rules

__all__ = ["Rules"]
