"""Sinks: whole-table swaps, tables replaced by partition, and exactly-once appends."""

from connscope.sinks.append import append_batch, read_appended
from connscope.sinks.store import DOOMED, Store
from connscope.sinks.tables import current_version, publish, read_published, row_count

__all__ = ["DOOMED", "Store", "append_batch", "current_version", "publish", "read_appended", "read_published", "row_count"]
