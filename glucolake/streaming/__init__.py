"""Structured Streaming jobs that incrementally update stored tables.

Devices upload weeks late and exports repeat records months apart, so no job here uses a watermark or
drops late data. Deduplication state is kept in Parquet tables, because a state store could never evict
it. Each micro-batch is applied idempotently, so replaying it after a restart creates no duplicates.
"""
