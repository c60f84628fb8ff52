"""Emit one alert when a market becomes inactive and one recovery event when it resumes.

Each market has a two-field state and an event-time timeout, so an alert fires as soon as the
watermark passes its deadline, without waiting for another row from that market.
"""

import sys
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlake.landing.store import table_predicate
from marketlake.models.staging import TICKERS, with_fields
from marketlake.operators.periods import SECONDS_PER_HOUR
from marketlake.plans.lake import Lake
from marketlake.session import materialize
from marketlake.sources.curated import MARKET_KEY
from marketlake.storage import Table
from marketlake.streaming.job import StreamJob, append_idempotent, with_event_time

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# All timestamps below are in microseconds since the Unix epoch.
_SPAN_SCHEMA = "exchange_id STRING, symbol STRING, slice BIGINT, heard_min BIGINT, heard_max BIGINT"
_STATE_SCHEMA = "last_heard BIGINT, is_silent BOOLEAN"
_EVENT_SCHEMA = (
    "exchange_id STRING, symbol STRING, last_heard BIGINT, event STRING, at BIGINT"
)


class InactivityAlerts(StreamJob):
    """Append an alert to ``events`` for each gap longer than ``timeout_seconds``, and a recovery when it ends.

    Loading a valid ticker counts as activity for its market. The watermark is the maximum
    ``loaded_at`` across all rows. Files should arrive in load order; activity older than a
    market's last-seen time is ignored.
    """

    name = "silence_alerts"
    input_table = "raw_records"
    state_partitions = 4

    def __init__(self, lake: Lake, timeout_seconds: int = SECONDS_PER_HOUR):
        super().__init__(lake)
        self.events = Table(self.spark, f"{self.root}/events")
        self._patience = timeout_seconds * 1_000_000

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Watermarks and timeouts have millisecond precision, so scale event time by 1000 to preserve microseconds.
        scaled_time_expr = "timestamp_millis(unix_micros(loaded_at)) AS tick"
        watermarked_df = stream_df.selectExpr("*", scaled_time_expr).withWatermark(
            "tick", "0 seconds"
        )
        # Filter via explode: a predicate would be pushed below the watermark, which must see rows from every source.
        ticker_payload_expr = f"explode(IF(is_valid AND {table_predicate(TICKERS.source, TICKERS.entity)}, array(payload), NULL))"
        key_fields = [field for field in TICKERS.fields if field.name in MARKET_KEY]
        activity_df = (
            with_fields(
                watermarked_df.selectExpr(
                    "unix_millis(tick) AS heard", f"{ticker_payload_expr} AS payload"
                ),
                key_fields,
            )
            .selectExpr(*MARKET_KEY, f"heard DIV {self._patience} AS slice", "heard")
            .dropna()
        )
        # Use a null event time so that rows exactly at the watermark are not dropped as late.
        spans_df = activity_df.mapInArrow(
            _aggregate_activity_spans, _SPAN_SCHEMA
        ).selectExpr("*", "timestamp(NULL) AS tick")
        update_state = partial(_update_market_state, self._patience)
        events_df = (
            with_event_time(spans_df, "tick", watermarked_df.schema["tick"])
            .groupBy(*MARKET_KEY)
            .applyInPandasWithState(
                update_state,
                _EVENT_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return events_df.selectExpr(
            *MARKET_KEY,
            "timestamp_micros(last_heard) AS last_heard_at",
            "event",
            "timestamp_micros(at) AS event_at",
        )

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        # State is only saved when the batch is computed, so materialize it even if its events are already committed.
        append_idempotent(self.events, materialize(batch_df, "alerts"), batch_no)


def _aggregate_activity_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each market's time buckets to their min and max timestamps to reduce the shuffle.

    A bucket is one timeout wide, so no gap within it can trigger an alert.
    """
    for batch in batches:
        grouped = pa.table(batch).group_by([*MARKET_KEY, "slice"], use_threads=False)
        yield from grouped.aggregate([("heard", "min"), ("heard", "max")]).to_batches()


def _update_market_state(
    patience: int, market: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one market's state from new activity spans or a timeout, and yield the resulting events."""
    spans = {}
    for pdf in () if state.hasTimedOut else frames:
        for bucket, start, end in (
            pdf[["slice", "heard_min", "heard_max"]].to_numpy().tolist()
        ):
            earliest, latest = spans.get(bucket, (start, end))
            spans[bucket] = min(start, earliest), max(end, latest)
    spans = sorted(spans.values())

    events = []
    last_seen, is_inactive = state.get if state.exists else (spans[0][0], False)
    for start, end in spans:
        if end > last_seen:
            if start > last_seen + patience and not is_inactive:
                events.append((last_seen, "alert", last_seen + patience))
            if start > last_seen + patience or is_inactive:
                events.append(
                    (last_seen, "recovery", start if start > last_seen else end)
                )
            last_seen, is_inactive = end, False
    if not is_inactive and last_seen + patience < state.getCurrentWatermarkMs():
        events.append((last_seen, "alert", last_seen + patience))
        is_inactive = True

    state.update((last_seen, is_inactive))
    if not is_inactive:
        state.setTimeoutTimestamp(last_seen + patience)
    if events:
        yield pd.DataFrame(
            [(*market, *event) for event in events],
            columns=[*MARKET_KEY, "last_heard", "event", "at"],
        )
