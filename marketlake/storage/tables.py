"""Tables with a stage-then-commit write protocol.

A table is plain Parquet with one directory per write. A write is committed once its marker file exists::

    <table>/write=7/source=exchange/.../part-00000.parquet
    <table>/write=7/_APPENDED

An interrupted write therefore leaves the table unchanged. Files are never modified or deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.errors import ConcurrentWriteError, ConfigurationError
from marketlake.functions.sql import identifier
from marketlake.session import RECORD_CODEC
from marketlake.storage.folders import Folder
from marketlake.storage.frames import empty_frame

# Commit marker file names for an append and for a full overwrite.
APPENDED, REPLACED = "_APPENDED", "_REPLACED"

# Partition expression for a single-partition table that is always written in full.
WHOLE = "'all'"

PublishFn = Callable[[], None]
SaveFn = Callable[[DataFrame, str], None]


class Table:
    """A snapshot of a table as of when this instance was created or last committed a write.

    Attributes:
        notes: metadata committed with the data, such as a high-water mark. Entries persist until overwritten.
        next_write: the version number of this instance's next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._format = file_format
        self.path = self._folder.path
        self.schema: str | StructType | None = schema
        self.notes: dict = {}
        self.next_write = (
            max(map(_parse_partition_number, self._folder.glob("write=*")), default=0)
            + 1
        )
        marker_path_parts = (
            marker_path.rpartition("/")
            for marker_path in self._folder.glob(f"write=*/{{{APPENDED},{REPLACED}}}")
        )
        self._markers = dict(
            sorted(
                (_parse_partition_number(folder), marker)
                for folder, _, marker in marker_path_parts
            )
        )
        if self._markers:
            latest_version = max(self._markers)
            self._adopt(
                json.loads(
                    self._folder.read_text(
                        f"write={latest_version}/{self._markers[latest_version]}"
                    )
                )
            )

    @property
    def exists(self) -> bool:
        return bool(self._markers)

    @property
    def last_append(self) -> int:
        """The version of the latest append, or 0 if there is none. Used as a cursor for incremental reads."""
        return max(self.appends(), default=0)

    @property
    def last_replacement(self) -> int:
        return max(
            (
                version
                for version, marker in self._markers.items()
                if marker == REPLACED
            ),
            default=0,
        )

    def appends(self, after: int = 0) -> list[int]:
        """Return the append versions greater than ``after``, including those that were later rewritten."""
        return [
            version
            for version, marker in self._markers.items()
            if marker == APPENDED and version > after
        ]

    def folders(
        self,
        versions: Sequence[int] | None = None,
        partitions: Sequence[str] | None = None,
    ) -> list[str]:
        """List the directories of the current or given versions, filtered by globs like ``source=exchange/*``."""
        if versions is None:
            base_version = self.last_replacement
            versions = [version for version in self._markers if version >= base_version]
        if not versions or partitions is None:
            return [f"{self.path}/write={version}" for version in versions]
        version_glob = f"write={{{','.join(map(str, versions))}}}"
        return [
            path
            for pattern in partitions
            for path in self._folder.glob(f"{version_glob}/{pattern}")
        ]

    def read(
        self,
        versions: Sequence[int] | None = None,
        partitions: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the table, optionally restricted to the given versions and partitions (see ``folders``)."""
        return self.load(self.folders(versions, partitions))

    def last_write(self) -> DataFrame:
        """Read only the rows of the latest write."""
        return self.read(list(self._markers)[-1:])

    def load(self, paths: Sequence[str]) -> DataFrame:
        if self.schema is None:
            raise ConfigurationError(f"nothing has been written to {self.path}")
        if not paths:
            return empty_frame(self.spark, self.schema)
        df = self.spark.read.load(
            list(paths), self._format, self.schema, basePath=self.path
        )
        return df.selectExpr(*map(identifier, self.schema.names))

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows`` to the table."""
        self.draft(rows, **notes)()

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the entire table with ``rows``. The write is not reported by ``appends``."""
        self.draft(rows, REPLACED, **notes)()

    def compact(self) -> None:
        """Compact the table into fewer files."""
        self.replace(self.read().hint("rebalance", *self._partition_by))

    def draft(
        self,
        rows: DataFrame,
        marker: str = APPENDED,
        save: SaveFn | None = None,
        **notes,
    ) -> PublishFn:
        """Write ``rows`` to a staging directory, using ``save`` if given, and return a callback that commits them."""
        staging_dir = f"draft-{uuid.uuid4().hex}"
        (save or self.save)(rows, f"{self.path}/{staging_dir}")
        return partial(
            self._publish, staging_dir, marker, rows.schema.toNullable(), notes
        )

    def save(self, rows: DataFrame, folder: str) -> None:
        options = {"compression": RECORD_CODEC} if self._format == "parquet" else {}
        rows.write.save(
            folder, self._format, partitionBy=self._partition_by or None, **options
        )

    def unused_folders(self) -> list[str]:
        """List the directories of superseded writes, which can be deleted once all readers are past them."""
        base_version = self.last_replacement
        return [
            path
            for path in self._folder.glob("write=*")
            if _parse_partition_number(path) < base_version
        ]

    def _publish(
        self, staging_dir: str, marker: str, schema: StructType, notes: dict
    ) -> None:
        try:
            self._folder.move(staging_dir, f"write={self.next_write}")
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has changed; run the job again"
            ) from error
        metadata_json = json.dumps(
            {"schema": schema.jsonValue(), "notes": self.notes | notes}
        )
        self._folder.publish_text(f"write={self.next_write}/{marker}", metadata_json)
        self._markers[self.next_write] = marker
        self.next_write += 1
        self._adopt(json.loads(metadata_json))

    def _adopt(self, metadata: dict) -> None:
        self.schema, self.notes = (
            StructType.fromJson(metadata["schema"]),
            metadata["notes"],
        )


class PartitionedTable:
    """A table that supports partition-level overwrites. Reads use the latest version of each partition.

    ``partition`` is a SQL expression for a row's partition value, which must not be null or empty.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str = WHOLE):
        self.partition = partition
        self._table = Table(spark, path, partition_by=["part"])

    @property
    def exists(self) -> bool:
        return self._table.exists

    @property
    def notes(self) -> dict:
        return self._table.notes

    def folders(self) -> dict[str, str]:
        """Map each partition value to its latest directory."""
        sorted_paths = sorted(
            self._table.folders(partitions=["part=*"]),
            key=lambda path: _parse_partition_number(path.rpartition("/")[0]),
        )
        return {_parse_partition_value(path): path for path in sorted_paths}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        selected_paths = [
            path
            for name, path in self.folders().items()
            if partitions is None or name in partitions
        ]
        return self._table.load(selected_paths).drop("part")

    def last_write(self) -> DataFrame:
        """Read only the partitions of the latest write."""
        return self._table.last_write().drop("part")

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the entire table with ``rows``."""
        self._table.replace(self._laid_out(rows), **notes)

    def overwrite(self, rows: DataFrame, partitions: Collection[str], **notes) -> None:
        """Atomically overwrite the given partitions with ``rows``. Those with no matching rows become empty."""

        def save(partitioned_df: DataFrame, path: str) -> None:
            self._table.save(partitioned_df, path)
            folder = Folder(self._table.spark, path)
            for name in set(partitions) - set(
                map(_parse_partition_value, folder.glob("part=*"))
            ):
                folder.make(f"part={quote(name, safe='')}")

        self._table.draft(self._laid_out(rows), save=save, **notes)()

    def compact(self) -> None:
        """Compact the table into a single write."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List the directories of superseded writes and partitions, which can be deleted once no reader uses them."""
        overwritten = set(self._table.folders(partitions=["part=*"])) - set(
            self.folders().values()
        )
        return [*self._table.unused_folders(), *sorted(overwritten)]

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        partitioned_df = rows.selectExpr("*", f"{self.partition} AS part")
        return (
            partitioned_df
            if self.partition == WHOLE
            else partitioned_df.hint("rebalance", "part")
        )


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _parse_partition_number(folder: str) -> int:
    return int(_parse_partition_value(folder))
