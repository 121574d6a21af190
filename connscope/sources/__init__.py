"""Readers for the telemetry tables and their canonical forms."""

from connscope.sources.tables import (
    canonical_from_batches,
    canonical_from_flat,
    flatten_batches,
    read_batches,
    read_billing,
    read_cluster_history,
    read_driver_support,
    read_handshakes,
    read_projects,
    table_path,
)

__all__ = [
    "canonical_from_batches",
    "canonical_from_flat",
    "flatten_batches",
    "read_batches",
    "read_billing",
    "read_cluster_history",
    "read_driver_support",
    "read_handshakes",
    "read_projects",
    "table_path",
]
