"""Detect platform API outages from the failure feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.operators.timeline import Timeline, max_before
from coldlake.runtime import materialize

_MICROS_PER_MINUTE = 60_000_000


def find_failure_bursts(
    calls: DataFrame, gap_minutes: int = 10, least_failures: int = 5
) -> DataFrame:
    """Sessionize each endpoint's failed calls into bursts, splitting on gaps over ``gap_minutes``.

    ``calls`` is the output of ``parse_failed_calls``. Calls in the same tumbling window of
    ``gap_minutes`` always belong to one burst, so they are pre-aggregated. This keeps the sort
    input small no matter how many calls fail during an outage.
    """
    windows = materialize(
        calls.groupBy("endpoint", F.window("failed_at", f"{gap_minutes} minutes"))
        .agg(
            F.min("failed_at").alias("first_at"),
            F.max("failed_at").alias("last_at"),
            F.count("*").alias("failures"),
            F.count_if("server_error").alias("server_errors"),
        )
        .drop("window")
    )
    gap = F.unix_micros("first_at") - F.unix_micros("previous_at")
    burst_start = F.when(
        gap.isNull() | (gap > gap_minutes * _MICROS_PER_MINUTE), F.col("first_at")
    )
    timeline = Timeline.of(windows, ["endpoint"], "first_at")
    with_previous = timeline.with_columns(
        windows, previous_at=max_before(F.col("last_at"))
    )
    return (
        timeline.with_columns(with_previous, last_opening=max_before(burst_start))
        .groupBy(
            "endpoint", F.coalesce(burst_start, "last_opening").alias("started_at")
        )
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.sum("server_errors").alias("server_errors"),
        )
        .filter(F.col("failures") >= least_failures)
    )
