"""Helpers for pruning scans to the time periods and partitions that a batch affects."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from marketlake.functions.sql import is_in
from marketlake.functions.times import period_number

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Maximum number of ranges pushed down to a scan for data skipping. The predicate is exact regardless of this limit.
_MAX_SCAN_RANGES = 16


@dataclass(frozen=True)
class Periods:
    """Fixed-length time periods, identified by their period numbers since the Unix epoch in ascending order."""

    numbers: Sequence[int]
    seconds: int

    def contain(self, timestamp: str) -> str:
        """Return a SQL predicate matching timestamps in these periods, with range bounds for pushdown."""
        if not self.numbers:
            return "FALSE"
        gaps = sorted(
            (gap for gap in pairwise(self.numbers) if gap[1] > gap[0] + 1),
            key=lambda gap: gap[0] - gap[1],
        )
        bounds = sorted(
            [
                self.numbers[0],
                *(end for gap in gaps[: _MAX_SCAN_RANGES - 1] for end in gap),
                self.numbers[-1],
            ]
        )
        range_predicate = " OR ".join(
            f"{timestamp} >= timestamp_seconds({first * self.seconds})"
            f" AND {timestamp} < timestamp_seconds({(last + 1) * self.seconds})"
            for first, last in zip(bounds[::2], bounds[1::2], strict=True)
        )
        return f"({range_predicate}) AND {is_in(period_number(timestamp, self.seconds), self.numbers)}"


def collect_periods(
    df: DataFrame,
    period_seconds: int,
    timestamp: str = "observed_at",
    margin_seconds: int = 0,
) -> Periods:
    """Collect the periods within ``margin_seconds`` of any row's timestamp.

    The margin should be small. The result size is bounded by the time range, not the row count.
    """
    periods = df.filter(f"{timestamp} IS NOT NULL").selectExpr(
        explode_nearby_periods(timestamp, period_seconds, margin_seconds)
    )
    return Periods(
        sorted(number for (number,) in periods.distinct().collect()), period_seconds
    )


def explode_nearby_periods(
    timestamp: str, period_seconds: int, margin_seconds: int
) -> str:
    """Return a SQL generator expression for the period numbers within ``margin_seconds`` of a timestamp."""
    first, last = (
        period_number(
            f"{timestamp} {sign} INTERVAL {margin_seconds} SECONDS", period_seconds
        )
        for sign in "-+"
    )
    return f"explode(sequence({first}, {last}))"


def day_partition_expr(timestamp: str) -> str:
    """Return a SQL expression for a timestamp's daily partition name."""
    return _partition_name_expr(timestamp, "yyyy-MM-dd")


def month_partition_expr(timestamp: str) -> str:
    """Return a SQL expression for a timestamp's monthly partition name."""
    return _partition_name_expr(timestamp, "yyyy-MM")


def year_partition_expr(timestamp: str) -> str:
    """Return a SQL expression for a timestamp's yearly partition name."""
    return _partition_name_expr(timestamp, "yyyy")


def collect_partitions(df: DataFrame, partition_expr: str) -> list[str]:
    """Return the sorted, distinct partition names in ``df``."""
    return sorted(
        name for (name,) in df.selectExpr(partition_expr).distinct().collect()
    )


def _partition_name_expr(timestamp: str, date_pattern: str) -> str:
    return f"coalesce(date_format({timestamp}, '{date_pattern}'), 'undated')"
