"""A consumer-side mart replica, kept in sync using only the published change sets."""

from datetime import datetime

from pyspark.sql import DataFrame

from marketlake.errors import ConfigurationError
from marketlake.operators.diff import apply_changes
from marketlake.operators.joins import union_all
from marketlake.operators.periods import collect_partitions
from marketlake.plans.change_feed import (
    INITIAL_WATERMARK,
    WatermarkRange,
    get_change_table,
    list_published_watermarks,
)
from marketlake.plans.warehouse import Warehouse
from marketlake.storage import PartitionedTable


class MartReplica:
    """A replica of one mart, stored at ``path``. It starts empty, at ``INITIAL_WATERMARK``.

    Applying a change set reads and rewrites only the affected partitions. They are committed together
    with its watermark, so each change set is applied exactly once even if the job is restarted.
    """

    def __init__(self, warehouse: Warehouse, mart: str, path: str):
        if mart not in warehouse.catalog.marts:
            raise ConfigurationError(
                f"unknown mart {mart!r}; choose from {list(warehouse.catalog.marts)}"
            )
        self.table = PartitionedTable(
            warehouse.spark, path, warehouse.catalog.period(mart)
        )
        self._warehouse = warehouse
        self._mart = mart

    @property
    def mark(self) -> datetime:
        """The current watermark. The replica matches the mart built from the rows loaded before it."""
        return (
            datetime.fromisoformat(self.table.notes["mark"])
            if self.table.exists
            else INITIAL_WATERMARK
        )

    def catch_up(self) -> list[WatermarkRange]:
        """Apply the chain of change sets up to the latest watermark, and return their watermark ranges.

        Fails if a change set in the chain was never published, or if a change set removes a row
        that is missing from the replica.
        """
        published = list_published_watermarks(self._warehouse, self._mart)
        chains: dict[datetime, list[WatermarkRange]] = {self.mark: []}
        for start, end in published:
            if start in chains:
                chains.setdefault(end, [*chains[start], (start, end)])
        latest = max([self.mark, *(end for _, end in published)])
        if latest not in chains:
            raise ConfigurationError(
                f"publish the changes of {self._mart} from {max(chains)} to {latest} first"
            )
        for watermarks in chains[latest]:
            self._apply(
                get_change_table(self._warehouse, self._mart, watermarks).read(),
                watermarks[1],
            )
        return chains[latest]

    def _apply(self, changes: DataFrame, watermark: datetime) -> None:
        changed_rows = union_all(
            changes.filter(f"{side} IS NOT NULL").select(f"{side}.*")
            for side in ("old", "new")
        )
        partitions = collect_partitions(changed_rows, self.table.partition)
        existing = (
            self.table.read(partitions) if self.table.exists else changed_rows.limit(0)
        )
        self.table.overwrite(
            apply_changes(existing, changes), partitions, mark=watermark.isoformat()
        )
