"""Tables maintained by streaming upserts, unaffected by arrival order, batching and replays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.declared import FAILURE_GLOB
from coldlake.functions.times import utc_hour
from coldlake.lake import Table
from coldlake.operators.copies import deduplicate_stream
from coldlake.operators.failures import parse_failed_calls
from coldlake.operators.ordered import get_max_per_key
from coldlake.operators.recommendations import (
    select_best_options,
    parse_requests,
    to_silver,
)
from coldlake.operators.text import cast_to_strings
from coldlake.sources.landing import Landing
from coldlake.streaming.runner import upsert_stream

HOURLY_REQUESTS_TABLE = "hourly_requests"
BEST_RECOMMENDATIONS_TABLE = "best_recommendations"
FAILURE_COUNTS_TABLE = "failure_counts"


def merge_extracts(table: Table, extracts: DataFrame) -> None:
    """Upsert a stream of overlapping source table extracts into the bronze table by id.

    The row with the latest ``extract_time`` per id is kept in streaming state, so a late-arriving
    extract cannot overwrite a newer one and the table does not need that column. Rows with
    ``id <= 0`` are test data and are filtered out.
    """
    value_columns = [
        name for name in extracts.columns if name not in ("id", "extract_time")
    ]
    latest_df = get_max_per_key(
        extracts.filter("id > 0"), ["id"], ["extract_time", *value_columns]
    )
    upsert_stream(table, cast_to_strings(latest_df.drop("extract_time")), ["id"])


def count_hourly_requests(
    table: Table, bronze: DataFrame, any_root: bool = False
) -> None:
    """Maintain request counts per customer and UTC hour, deduplicating retries and reloads."""
    requests_df = parse_requests(bronze, any_root).select(
        "customer_id", "request_id", "timestamp"
    )
    deduplicated_df = deduplicate_stream(requests_df.filter("timestamp IS NOT NULL"))
    hourly_df = deduplicated_df.groupBy(
        "customer_id", utc_hour(F.col("timestamp")).alias("hour_start")
    ).agg(
        F.count("*").alias("requests"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    upsert_stream(
        table, hourly_df, ["customer_id", "hour_start"], by_day_of="hour_start"
    )


def track_best_recommendations(
    table: Table, bronze: DataFrame, any_root: bool = False
) -> None:
    """Maintain the latest top-ranked option per order. Late-arriving older requests are ignored."""
    key_columns = ["customer_id", "order_id"]
    option_columns = [
        "carrier_service_code",
        "warehouse_code",
        "box_sku",
        "refrigerant",
    ]
    silver_df = to_silver(
        bronze, ["order_id", "option_rank", *option_columns], any_root
    )
    options_df = select_best_options(silver_df, *option_columns).withColumnRenamed(
        "timestamp", "recommended_at"
    )
    latest_df = get_max_per_key(
        options_df, key_columns, ["recommended_at", "request_id", *option_columns]
    )
    upsert_stream(table, latest_df, key_columns)


def count_failures(table: Table, landing: Landing) -> None:
    """Maintain failed call counts per endpoint in one-hour windows that slide every 15 minutes."""
    failures_df = parse_failed_calls(landing.stream(FAILURE_GLOB, table.checkpoint))
    window_start = F.col("window.start").alias("window_start")
    counts_df = (
        failures_df.groupBy("endpoint", F.window("failed_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("failures"),
            F.count_if("server_error").alias("server_errors"),
        )
        .select("endpoint", window_start, "failures", "server_errors")
    )
    upsert_stream(
        table, counts_df, ["endpoint", "window_start"], by_day_of="window_start"
    )
