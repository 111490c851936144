"""Keyset pagination by id: pages, page bounds, split points and high-water marks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coldlake.functions.text import parse_id
from coldlake.operators.sketches import estimate_quantiles
from coldlake.operators.timeline import Timeline, max_before, sum_before
from coldlake.operators.unions import union_with_labels
from coldlake.runtime import materialize
from coldlake.sources.changes import ChangeWindow

PAGE_SIZE = 10_000


def get_page(df: DataFrame, window: ChangeWindow, size: int = PAGE_SIZE) -> DataFrame:
    """Return the window's first ``size`` rows by id. The last id is the next ``after_id``."""
    return window.rows_of(df).orderBy(window.numeric_id()).limit(size)


def compute_page_bounds(
    tables: Mapping[str, DataFrame],
    window: ChangeWindow,
    sizes: Sequence[int] = (PAGE_SIZE,),
) -> DataFrame:
    """Compute the id range of every page that repeated calls to ``get_page`` would return.

    Assumes unique ids. They are numbered once, in parallel, instead of fetching pages sequentially.
    """
    id_col = window.numeric_id().alias("id")
    ids_by_table = {
        name: window.rows_of(df).select(id_col) for name, df in tables.items()
    }
    ids_df = materialize(union_with_labels(ids_by_table))
    return (
        Timeline.of(ids_df, ["table_name"], "id")
        .with_columns(
            ids_df, place=sum_before(F.lit(1)), previous_id=max_before(F.col("id"))
        )
        .withColumn("page_size", F.explode(F.lit(list(sizes))))
        .groupBy(
            "table_name",
            "page_size",
            F.expr("int(place div page_size + 1) AS page_number"),
        )
        .agg(
            F.min(F.coalesce("previous_id", F.lit(window.after_id))).alias("after_id"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("row_count"),
        )
    )


def compute_split_points(
    tables: Mapping[str, DataFrame], ranges: int, key: str = "id"
) -> DataFrame:
    """Estimate the ids that split each table into ranges of equal row count, even with id gaps."""
    ids_df = union_with_labels({name: df.select(key) for name, df in tables.items()})
    probabilities = [boundary / ranges for boundary in range(1, ranges)]
    return (
        estimate_quantiles(ids_df, ["table_name"], key, probabilities)
        .select("table_name", F.posexplode("quantiles").alias("boundary", "upper_id"))
        .withColumn("boundary", F.col("boundary") + 1)
    )


def get_high_water_mark(df: DataFrame, key: str = "id") -> DataFrame:
    """Return a table's row count, maximum numeric id and number of null or unparseable ids."""
    is_string_key = isinstance(df.schema[key].dataType, StringType)
    ids_df = df.select(
        (parse_id(F.col(key)) if is_string_key else F.col(key).cast("bigint")).alias(
            "id"
        )
    )
    return ids_df.agg(
        F.count("*").alias("row_count"),
        F.max("id").alias("max_id"),
        (F.count("*") - F.count("id")).alias("unreadable_ids"),
    )
