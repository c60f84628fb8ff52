"""Partitioned Parquet tables with atomic writes."""

from marketlake.storage.frames import empty_frame, local_frame
from marketlake.storage.tables import WHOLE, PartitionedTable, Table

__all__ = ["WHOLE", "PartitionedTable", "Table", "empty_frame", "local_frame"]
