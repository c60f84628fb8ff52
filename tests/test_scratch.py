"""Scratch folders are cleaned up, and only by the job that created them."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from marketlake.session import (
    run_concurrently,
    materialize,
    scratch_scope,
    new_work_folder,
)
from marketlake.streaming.sessions import PollSessions
from tests.support.frames import parse_utc, column


@pytest.fixture
def left_behind(spark):
    """Return a function that lists the name prefixes of this test's remaining work folders."""
    root = Path(new_work_folder(spark, "any")).parent
    existing_paths = set(root.glob("*"))
    return lambda: sorted(
        path.name.rpartition("-")[0] for path in set(root.glob("*")) - existing_paths
    )


def test_scope_removes_only_its_own_scratch_folders(spark, left_behind):
    df = spark.range(3)
    earlier_df = materialize(df, "earlier")
    with scratch_scope(spark), ThreadPoolExecutor() as executor:
        outer_df = materialize(df, "outer")
        executor.submit(materialize, df, "beside").result()
        df.write.parquet(new_work_folder(spark, "result"))
        with scratch_scope(spark):
            run_concurrently(spark, [lambda: materialize(outer_df, "inner")] * 2)
        assert left_behind() == ["beside", "earlier", "outer", "result"]

    assert left_behind() == ["beside", "earlier", "result"]
    assert earlier_df.count() == 3


def test_scratch_is_cleaned_up_on_failure(spark, left_behind):
    with pytest.raises(ConnectionError), scratch_scope(spark):
        materialize(spark.range(3), "doomed")
        raise ConnectionError("the job was killed")
    assert left_behind() == []


def test_stream_cleans_up_scratch_between_batches(deliver, left_behind):
    poll = {
        "entity": "ticker",
        "exchange_id": "desk",
        "symbol": "A/B",
        "fetched_at": parse_utc("2024-03-01"),
    }
    deliver(PollSessions, [poll | {"response_id": 1}])
    job = deliver(PollSessions, [poll | {"response_id": 2}], crash=True)

    assert left_behind() == []
    assert column(job.sessions.read(), "poll_count") == [2]
