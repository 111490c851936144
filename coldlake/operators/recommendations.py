"""Transform logged requests (bronze) into one row per recommended shipping option (silver).

All transformations are row-wise, so they need no shuffle and work in both streaming and batch jobs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.declared import RECOMMENDATION_FIELDS
from coldlake.functions.json import parse_json_object_array, string_struct_type
from coldlake.functions.paths import file_name, segments_after, segments_from
from coldlake.functions.times import parse_timestamp

NESTED_COLUMN = "order_recommendation"

# Request-level columns stored with each recommendation in silver.
CONTEXT_COLUMNS = (
    "profile_id",
    "use_profile",
    "config",
    "features",
    "async_origin",
    "timestamp",
    "input_file_name",
    "request_id",
    "customer_id",
    "request_type",
    "processed_time",
)

# In a request path, this segment is followed by {customer}/{kind}/{type}/... Under the standard
# root, scheme://container/landing/_v2, that puts the customer at position 6.
PATH_ANCHOR = "request_logging"
CUSTOMER_POSITION = 6


def extract_path_fields(path: Column, any_root: bool = False) -> dict[str, Column]:
    """Extract ``request_id``, ``customer_id`` and ``request_type`` from a request's file path.

    By default, customer and type are read from fixed positions. With ``any_root`` they are located
    relative to the ``request_logging`` segment, which supports landing roots of any depth.
    """
    segments = (
        segments_after(path, PATH_ANCHOR)
        if any_root
        else segments_from(path, CUSTOMER_POSITION)
    )
    return {
        "request_id": file_name(path),
        "customer_id": F.get(segments, 0),
        "request_type": F.get(segments, 2),
    }


def parse_requests(bronze_df: DataFrame, any_root: bool = False) -> DataFrame:
    """Add the columns from ``extract_path_fields`` to bronze rows and parse ``timestamp``."""
    path_fields = extract_path_fields(F.col("input_file_name"), any_root)
    return bronze_df.withColumns(
        {"timestamp": parse_timestamp(F.col("timestamp")), **path_fields}
    )


def parse_options(orders: Column, fields: Iterable[str] = ()) -> Column:
    """Parse the recommendations in a request's ``orders`` JSON, reading only the given fields."""
    return parse_json_object_array(orders, string_struct_type(fields))


def count_options(orders: Column) -> Column:
    """Return the number of silver rows a request produces."""
    return F.greatest(F.array_size(parse_options(orders)), F.lit(0))


def to_silver(
    bronze_df: DataFrame,
    fields: Iterable[str] = RECOMMENDATION_FIELDS,
    any_root: bool = False,
) -> DataFrame:
    """Explode requests into one row per recommendation, as a struct plus the context columns.

    Requests whose ``orders`` is missing, empty or malformed produce no rows.
    """
    recommendation = F.explode(parse_options(F.col("orders"), fields)).alias(
        NESTED_COLUMN
    )
    return parse_requests(bronze_df, any_root).select(recommendation, *CONTEXT_COLUMNS)


def flatten(silver_df: DataFrame) -> DataFrame:
    """Flatten silver's recommendation struct into top-level columns."""
    return silver_df.select(f"{NESTED_COLUMN}.*", *CONTEXT_COLUMNS)


def select_recommendations(history_df: DataFrame, *fields: str) -> DataFrame:
    """Select flattened recommendation fields and the context columns from bronze or silver history.

    Only the requested fields are read from silver or parsed from bronze.
    """
    silver_df = (
        history_df
        if NESTED_COLUMN in history_df.columns
        else to_silver(history_df, fields)
    )
    return silver_df.select(
        *[f"{NESTED_COLUMN}.{field}" for field in fields], *CONTEXT_COLUMNS
    )


def select_best_options(history_df: DataFrame, *fields: str) -> DataFrame:
    """Filter ``select_recommendations`` to top-ranked options with an order ID and a timestamp."""
    return select_recommendations(
        history_df, "order_id", "option_rank", *fields
    ).filter("option_rank = '1' AND order_id IS NOT NULL AND timestamp IS NOT NULL")
