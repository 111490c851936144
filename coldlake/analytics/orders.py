"""Reconstruct order status history and reship lineage, which current order rows do not show."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.operators.chains import find_chain_ends
from coldlake.operators.joins import lookup_join
from coldlake.operators.timeline import (
    Timeline,
    max_before,
    min_after,
    sum_after,
    sum_before,
)


def status_history(extracts: DataFrame) -> DataFrame:
    """Return one row per order status period (SCD Type 2) from overlapping table extracts."""
    timeline = Timeline.of(extracts, ["id"], "extract_time")
    snapshots = timeline.with_columns(
        extracts.select("id", "extract_time", "status", "modified_datetime").distinct(),
        previous=max_before(F.struct("extract_time", "status")),
        later_pulls=sum_after(F.lit(1)),
    )
    periods = timeline.with_columns(
        snapshots.filter("previous IS NULL OR status IS DISTINCT FROM previous.status"),
        earlier_periods=sum_before(F.lit(1)),
        next=min_after(F.struct("extract_time", "modified_datetime", "later_pulls")),
    )
    return periods.select(
        "id",
        (F.col("earlier_periods") + 1).cast("int").alias("version"),
        "status",
        F.col("modified_datetime").alias("valid_from"),
        F.col("next.modified_datetime").alias("valid_to"),
        (F.col("later_pulls") - F.coalesce("next.later_pulls", F.lit(-1))).alias(
            "extracts"
        ),
    )


def find_reship_roots(orders: DataFrame) -> DataFrame:
    """Trace each replacement order back through earlier replacements.

    The outcome is ``root`` if the chain ends at an original order, ``broken`` if it references a
    missing order id, and ``cycle`` if the references are circular.
    """
    edges = orders.select("id", F.col("reship_of_id").alias("target")).filter(
        "target IS NOT NULL"
    )
    existing_ids = orders.select(F.col("id").alias("end"), F.lit(True).alias("found"))
    outcome = (
        F.when(F.isnull("end"), "cycle")
        .when(F.col("found"), "root")
        .otherwise("broken")
    )
    return lookup_join(find_chain_ends(edges), existing_ids, ["end"], "left").select(
        "id",
        outcome.alias("outcome"),
        F.col("end").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
    )
