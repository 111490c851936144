"""Delivery and tracking reports built from the typed shipments table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.functions.json import parse_json_object_array, string_struct_type
from coldlake.functions.text import read_count
from coldlake.functions.times import (
    MICROS_PER_HOUR,
    parse_local_timestamp,
    parse_offset_timestamp,
    ntz_to_utc_timestamp,
    week_start,
)
from coldlake.operators.ordered import as_of_join
from coldlake.operators.recommendations import select_best_options


def recommendation_outcome(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Join each shipment to the best option as of its creation and compute excess transit days."""
    best_options = select_best_options(
        history, "carrier_service_code", "carrier_time_in_transit"
    ).select(
        "order_id",
        "timestamp",
        "request_id",
        F.col("carrier_service_code").alias("service"),
        read_count(F.col("carrier_time_in_transit")).alias("days"),
    )
    creation_events = shipments.select(
        "id",
        "observed_tnt",
        F.col("order_id").cast("string").alias("order_id"),
        ntz_to_utc_timestamp(F.col("created_dttm")).alias("timestamp"),
    )
    return as_of_join(creation_events, best_options, "order_id", "timestamp").select(
        F.col("id").alias("shipment_id"),
        "latest.request_id",
        F.col("latest.timestamp").alias("recommended_at"),
        F.col("latest.service").alias("recommended_service"),
        F.col("latest.days").alias("recommended_days"),
        (F.col("observed_tnt").cast("bigint") - F.col("latest.days")).alias(
            "days_over"
        ),
    )


def delivery_performance(shipments: DataFrame) -> DataFrame:
    """Compute on-time and late delivery counts and mean transit hours per service and ship week.

    On-time status uses the local date at the destination; transit hours use absolute timestamps.
    """
    shipped_at = F.col("shipped_dttm")
    delivered_at = F.col("delivered_dttm")
    transit_micros = F.unix_micros(
        parse_offset_timestamp(delivered_at)
    ) - F.unix_micros(parse_offset_timestamp(shipped_at))
    arrival_date = F.col("arrived")
    promised_date = F.col("estimated_delivery_date")
    return (
        shipments.filter("is_deleted IS NOT TRUE")
        .withColumn("arrived", parse_local_timestamp(delivered_at).cast("date"))
        .groupBy(
            "carrier_service_code_id",
            week_start(F.col("estimated_ship_date")).alias("week_start"),
        )
        .agg(
            F.count("*").alias("shipments"),
            F.count(arrival_date).alias("delivered"),
            F.count_if(arrival_date <= promised_date).alias("on_time"),
            F.count_if(arrival_date > promised_date).alias("late"),
            (F.avg(transit_micros) / MICROS_PER_HOUR).alias("mean_transit_hours"),
        )
    )


def scan_events(shipments: DataFrame) -> DataFrame:
    """Explode tracking history into one row per scan, with local and absolute timestamps."""
    scans = parse_json_object_array(
        F.col("tracking_scan_history"),
        string_struct_type(["status", "time", "facility"]),
    )
    return shipments.select("id", F.posexplode(scans).alias("place", "scan")).select(
        F.col("id").alias("shipment_id"),
        (F.col("place") + 1).alias("scan_number"),
        F.col("scan.status").alias("scan_status"),
        "scan.facility",
        parse_local_timestamp(F.col("scan.time")).alias("local_time"),
        parse_offset_timestamp(F.col("scan.time")).alias("scanned_at"),
    )
