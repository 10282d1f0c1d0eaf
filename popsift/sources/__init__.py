"""Readers with declared schemas and guarded, restartable sinks."""

from popsift.sources.tables import read_table, read_text_csv, scan_partitions, scan_shards

__all__ = ["read_table", "read_text_csv", "scan_partitions", "scan_shards"]
