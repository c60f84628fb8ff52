from types import SimpleNamespace

import pytest

from marketlake.errors import ConcurrentWriteError, ConfigurationError
from marketlake.plans.upserts import replace_rows, upsert
from marketlake.session import new_work_folder
from marketlake.storage import WHOLE, PartitionedTable, Table, local_frame
from marketlake.storage.folders import Folder
from tests.support.frames import assert_same_rows, column


def ids(table: Table) -> list[int]:
    return sorted(column(table.read(), "id"))


def test_readers_are_snapshot_isolated_from_appends_and_replacements(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(2), mark="first")
    earlier_reader = Table(spark, tmp_path)
    table.append(spark.range(2, 3))
    assert ids(Table(spark, tmp_path)) == [0, 1, 2]
    assert column(table.last_write(), "id") == [2]

    table.replace(spark.range(7, 8))
    assert ids(Table(spark, tmp_path)) == [7]
    assert ids(earlier_reader) == [0, 1]
    assert table.notes == {"mark": "first"}
    assert len(table.unused_folders()) == 2


def test_compaction_leaves_one_folder_and_preserves_incremental_reads(spark, tmp_path):
    for i in range(1, 12):
        table = Table(spark, tmp_path)
        table.append(spark.range(i, i + 1))
    assert column(table.last_write(), "id") == [11]
    assert sorted(column(table.read(table.appends(after=7)), "id")) == [8, 9, 10, 11]

    table.compact()
    assert (ids(table), len(table.folders()), table.last_append) == (
        list(range(1, 12)),
        1,
        11,
    )
    assert sorted(column(table.read(table.appends(after=9)), "id")) == [10, 11]
    table.append(spark.range(12, 13))
    assert ids(Table(spark, tmp_path)) == list(range(1, 13))


def test_write_without_commit_marker_is_not_visible(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(Folder, "publish_text", None)
        Table(spark, tmp_path).append(spark.range(5))

    assert not Table(spark, tmp_path).exists
    Table(spark, tmp_path).append(spark.range(7, 8))
    assert ids(Table(spark, tmp_path)) == [7]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(100, numPartitions=4).selectExpr(
                "IF(id < 99, id, raise_error('lost')) AS id"
            )
        )

    assert ids(Table(spark, tmp_path)) == [0, 1]
    table.append(spark.range(2, 3))
    assert ids(Table(spark, tmp_path)) == [0, 1, 2]


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    writer = Table(spark, tmp_path)
    stale_writer = Table(spark, tmp_path)
    writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(spark.range(5))
    assert ids(Table(spark, tmp_path)) == [0]


def test_numeric_looking_partition_values_remain_strings(spark, tmp_path):
    df = local_frame(spark, [("007", 1), ("1e5", 2), ("_x", 3)], "name STRING, n INT")
    table = Table(spark, tmp_path / "with space", partition_by=["name"])
    table.append(df)

    assert_same_rows(table.read(), df)
    assert column(table.read(partitions=["name=007"]), "name") == ["007"]
    assert table.read(partitions=["name=absent"]).isEmpty()


@pytest.mark.parametrize("partition", [WHOLE, "concat_ws('', 'key: 100% /=', k)"])
def test_upserts_and_deletes(spark, tmp_path, partition):
    def make_df(*pairs):
        return local_frame(spark, pairs, "k STRING, v INT")

    def delete(key: str):
        replace_rows(
            table,
            make_df((key, 0)),
            make_df(),
            ["k"],
            column(make_df((key, 0)), partition),
        )

    table = PartitionedTable(spark, tmp_path, partition)
    table.replace(make_df(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    upsert(table, make_df(("a", 2), (None, 2), ("d", 2)), ["k"])
    delete("b")
    delete("d")
    upsert(table, make_df(("b", 4)), ["k"])

    expected_df = make_df(("a", 2), ("b", 4), ("c", 1), (None, 2))
    assert_same_rows(PartitionedTable(spark, tmp_path).read(), expected_df)
    assert len(table.unused_folders()) == (4 if partition == WHOLE else 5)
    table.compact()
    assert_same_rows(table.last_write(), expected_df)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    folders = {new_work_folder(spark, "job") for _ in range(2)}
    assert len(folders) == 2
    assert all(
        folder.startswith(spark.conf.get("spark.checkpoint.dir")) for folder in folders
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_work_folder(cluster_session, "job")
