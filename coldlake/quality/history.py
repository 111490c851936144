"""Data quality checks for dropped, missing, duplicate and late recommendation history records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.declared import RECOMMENDATION_FIELDS, REQUEST_COLUMNS, REQUEST_GLOB
from coldlake.functions.evaluation import evaluate_once
from coldlake.functions.json import (
    STRING_MAP_TYPE,
    is_json,
    object_keys,
    parse_json_object_array,
    starts_with_bracket,
)
from coldlake.functions.paths import file_name
from coldlake.functions.text import fingerprint, full_match
from coldlake.functions.times import MICROS_PER_HOUR
from coldlake.operators.joins import lookup_join, salted_join
from coldlake.operators.recommendations import (
    count_options,
    parse_options,
    extract_path_fields,
    select_recommendations,
)
from coldlake.operators.sketches import estimate_cardinalities, estimate_quantiles
from coldlake.operators.skew import detect_skewed_keys
from coldlake.operators.timeline import Timeline, max_before
from coldlake.operators.unions import union_with_labels
from coldlake.runtime import materialize
from coldlake.sources.landing import Landing

LATE_AFTER_HOURS = 24


def undeclared_keys(landing: Landing, bronze_df: DataFrame) -> DataFrame:
    """Find request and recommendation JSON keys that the declared schemas drop."""

    def explode_undeclared_keys(
        df: DataFrame, keys: Column, declared_keys: Sequence[str]
    ) -> DataFrame:
        undeclared_keys = F.array_except(keys, F.lit(list(declared_keys)))
        return df.select("seen", F.explode(undeclared_keys).alias("key_name"))

    lines_df = landing.lines(REQUEST_GLOB).withColumnRenamed("modified_time", "seen")
    options_df = bronze_df.select(
        F.col("processed_time").alias("seen"),
        F.explode(parse_json_object_array(F.col("orders"), STRING_MAP_TYPE)).alias(
            "option"
        ),
    )
    keys_by_level = {
        "request": explode_undeclared_keys(
            lines_df, object_keys(F.col("line")), REQUEST_COLUMNS
        ),
        "recommendation": explode_undeclared_keys(
            options_df, F.map_keys("option"), RECOMMENDATION_FIELDS
        ),
    }
    return (
        union_with_labels(keys_by_level, "level")
        .groupBy("level", "key_name")
        .agg(F.count("*").alias("objects"), F.min("seen").alias("first_seen"))
    )


def find_dropped_requests(bronze_df: DataFrame) -> DataFrame:
    """Return bronze rows that produce no silver rows, with the reason and their raw ``orders``."""
    orders = F.col("orders")
    reason = (
        F.when(_is_all_null(), "unreadable_line")
        .when(orders.isNull() | full_match(orders, r"[ \t\r\n]*"), "no_orders")
        .when(~is_json(orders), "malformed")
        .when(~starts_with_bracket(orders, "["), "scalar")
        .when(F.col("options") == 0, "empty_array")
        .otherwise("bad_element")
    )
    return (
        bronze_df.withColumn(
            "options", evaluate_once(F.array_size(parse_options(orders)))
        )
        .filter("options IS NULL OR options = 0")
        .select("input_file_name", "processed_time", reason.alias("reason"), "orders")
    )


def find_duplicate_requests(bronze_df: DataFrame) -> DataFrame:
    """Find request ids with duplicate bodies, caused by retries, reloads or repeated lines."""
    hashed_df = bronze_df.filter(~_is_all_null()).select(
        file_name(F.col("input_file_name")).alias("request_id"),
        fingerprint(*map(F.col, REQUEST_COLUMNS)).alias("body"),
        "input_file_name",
        "processed_time",
    )
    return (
        hashed_df.groupBy("request_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("body").alias("bodies"),
            F.count_distinct("input_file_name").alias("paths"),
            F.count_distinct("processed_time").alias("loads"),
        )
        .filter("row_count > bodies")
    )


def deduplicate_requests(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate bronze requests, keeping the earliest loaded row and a count of ``copies``.

    Duplicates share a request id and body; all-null rows are dropped. Any report can use the
    result in place of bronze to exclude retries and reloads from its counts.

    Request ids are counted first so that only rows with a repeated id are hashed and grouped.
    """
    join_keys = ["request_id"]
    keyed_df = bronze_df.withColumn("request_id", file_name(F.col("input_file_name")))
    duplicate_ids_df = materialize(
        keyed_df.groupBy(*join_keys).count().filter("count > 1")
    )
    valid_df = keyed_df.filter(~_is_all_null())
    skewed_keys = detect_skewed_keys(duplicate_ids_df, join_keys, "count")
    unique_df, candidates_df = (
        salted_join(valid_df, duplicate_ids_df, join_keys, how, skewed_keys)
        for how in ("left_anti", "left_semi")
    )
    earliest_record = F.min(
        F.struct("processed_time", "input_file_name", *REQUEST_COLUMNS)
    )
    columns = ["input_file_name", *REQUEST_COLUMNS, "processed_time"]
    return unique_df.selectExpr(*columns, "1L AS copies").unionByName(
        candidates_df.groupBy(*join_keys, fingerprint(*map(F.col, REQUEST_COLUMNS)))
        .agg(earliest_record.alias("first"), F.count("*").alias("copies"))
        .select("first.*", "copies")
    )


def summarize_loaded_files(bronze_df: DataFrame) -> DataFrame:
    """Count total and all-null rows per file and ingest run. A file loaded twice appears twice."""
    return bronze_df.groupBy("input_file_name", "processed_time").agg(
        F.count("*").alias("row_count"), F.count_if(_is_all_null()).alias("null_rows")
    )


def summarize_ingest_runs(requests_df: DataFrame) -> DataFrame:
    """Return file counts, row counts and the previous run time for each ingest run.

    Expects the output of ``parse_requests``. Rows without a valid timestamp count as untimed, and
    rows more than a day old at ingestion count as late.
    """
    lag_micros = F.unix_micros("processed_time") - F.unix_micros("timestamp")
    runs_df = materialize(
        requests_df.select(
            "processed_time",
            "input_file_name",
            lag_micros.alias("waited"),
            evaluate_once(count_options(F.col("orders"))).alias("options"),
        )
        .groupBy("processed_time")
        .agg(
            F.count_distinct("input_file_name").alias("files"),
            F.count("*").alias("bronze_rows"),
            F.sum("options").alias("silver_rows"),
            F.count_if(F.col("waited").isNull()).alias("untimed_rows"),
            F.count_if(F.col("waited") > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias(
                "late_rows"
            ),
        )
    )
    timeline = Timeline.of(runs_df, [], "processed_time")
    return timeline.with_columns(
        runs_df, previous_run=max_before(F.col("processed_time"))
    )


def reconcile_layers(
    bronze_df: DataFrame, silver_df: DataFrame, appended_df: DataFrame
) -> DataFrame:
    """Count files and each layer's total and newly appended rows per customer and request type."""
    layers = {"bronze": bronze_df, "silver": silver_df, "appended": appended_df}
    paths_by_layer = {name: df.select("input_file_name") for name, df in layers.items()}
    file_counts_df = (
        union_with_labels(paths_by_layer, "layer")
        .groupBy("input_file_name")
        .agg(*[F.count_if(F.col("layer") == name).alias(name) for name in layers])
    )
    new_silver_rows = F.when(F.col("appended") > 0, F.col("silver")).otherwise(0)
    return (
        file_counts_df.withColumns(extract_path_fields(F.col("input_file_name")))
        .groupBy("customer_id", "request_type")
        .agg(
            F.count("*").alias("files"),
            F.sum("bronze").alias("bronze_rows"),
            F.sum("appended").alias("new_bronze_rows"),
            F.sum("silver").alias("silver_rows"),
            F.sum(new_silver_rows).alias("new_silver_rows"),
        )
    )


def unanswered_orders(bronze_df: DataFrame) -> DataFrame:
    """Find requested orders with no recommendation, flagging those answered by another request."""

    def extract_order_ids(col_name: str) -> Column:
        ids = parse_options(F.col(col_name), ["order_id"])["order_id"]
        return F.coalesce(F.array_distinct(F.array_compact(ids)), F.array())

    def build_order_refs(ids: Column, path: Column) -> Column:
        return F.transform(
            ids,
            lambda order_id: F.struct(
                path.alias("input_file_name"), order_id.alias("order_id")
            ),
        )

    # A null path marks an answered order. Materialize both sets together to avoid parsing twice.
    unanswered_ids = F.array_except(extract_order_ids("orders_requested"), "answered")
    order_refs = F.concat(
        build_order_refs(unanswered_ids, F.col("input_file_name")),
        build_order_refs(F.col("answered"), F.lit(None).cast("string")),
    )
    parsed_df = bronze_df.withColumn(
        "answered", evaluate_once(extract_order_ids("orders"))
    )
    order_refs_df = materialize(parsed_df.select(F.inline(order_refs)).distinct())
    unanswered_df = order_refs_df.filter("input_file_name IS NOT NULL")
    answered_df = order_refs_df.filter("input_file_name IS NULL").selectExpr(
        "order_id", "true AS answered"
    )
    return lookup_join(unanswered_df, answered_df, ["order_id"], "left").select(
        "input_file_name",
        "order_id",
        F.isnotnull("answered").alias("answered_elsewhere"),
    )


def profile_recommendation_fields(history_df: DataFrame) -> DataFrame:
    """Profile the completeness and approximate cardinality of each recommendation field."""
    fields = RECOMMENDATION_FIELDS
    return estimate_cardinalities(
        select_recommendations(history_df, *fields).select(*fields)
    )


def estimate_ingest_lag(requests_df: DataFrame) -> DataFrame:
    """Estimate ingest lag percentiles in seconds per customer from ``parse_requests`` output."""
    percentiles = (50, 95, 99)
    lag_seconds = F.unix_seconds("processed_time") - F.unix_seconds("timestamp")
    lags_df = requests_df.select("customer_id", evaluate_once(lag_seconds).alias("lag"))
    return estimate_quantiles(
        lags_df, ["customer_id"], "lag", [p / 100 for p in percentiles]
    ).select(
        "customer_id",
        F.col("count").alias("requests"),
        *[
            F.col("quantiles")[i].alias(f"p{p}_seconds")
            for i, p in enumerate(percentiles)
        ],
    )


def _is_all_null() -> Column:
    """Check whether all request columns in a bronze row are null, as for an unparseable line."""
    return F.coalesce(*REQUEST_COLUMNS).isNull()
