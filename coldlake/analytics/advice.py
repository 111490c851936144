"""Recommendation reports. ``history`` is either the bronze or the silver history table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldlake.functions.json import parse_json_object_array, string_struct_type
from coldlake.functions.text import read_count, read_flag, read_number
from coldlake.functions.times import read_date, utc_day, week_start
from coldlake.operators.ordered import compute_summary_stats, get_max_per_key
from coldlake.operators.recommendations import (
    select_best_options,
    parse_options,
    select_recommendations,
)
from coldlake.operators.sketches import find_frequent_values
from coldlake.operators.timeline import Timeline, max_before
from coldlake.runtime import materialize

ORDER_KEYS = ["customer_id", "order_id"]
LANE_KEYS = ["carrier_service_code", "origin_postal_code", "destination_postal_code"]

# Maps each field of the typed table to its parser; None leaves the field as a string.
TYPED_FIELDS = {
    "order_id": None,
    "option_rank": read_count,
    "warehouse_code": None,
    "carrier_service_code": None,
    "box_sku": None,
    "box_insulated": read_flag,
    "carrier_time_in_transit": read_count,
    "estimated_ship_date": read_date,
    "estimated_delivery_date": read_date,
    "max_temp_f": read_number,
    "refrigerant": read_number,
    "order_weight": read_number,
}


def flatten_recommendations(history: DataFrame) -> DataFrame:
    """Return one flat, typed row per recommendation, including its box fill ratio."""
    packed_col = "product_dry_ice_volume"
    usable_col = "box_volume_usable"
    capacity = read_number(F.col(usable_col))
    return select_recommendations(
        history, *TYPED_FIELDS, packed_col, usable_col
    ).select(
        "request_id",
        "customer_id",
        F.col("timestamp").alias("requested_at"),
        *[
            parse(F.col(name)).alias(name) if parse else name
            for name, parse in TYPED_FIELDS.items()
        ],
        F.when(
            capacity > 0, F.try_divide(read_number(F.col(packed_col)), capacity)
        ).alias("box_fill"),
    )


def product_demand(history: DataFrame) -> DataFrame:
    """Count orders and units by warehouse, ship date and SKU from each order's latest best option."""
    shipping_keys = ["warehouse_code", "estimated_ship_date"]
    options = select_best_options(history, *shipping_keys, "products")
    items = parse_json_object_array(
        F.col("products"), string_struct_type(["sku", "quantity"])
    )
    return (
        get_max_per_key(options, ORDER_KEYS, ["timestamp", *shipping_keys, "products"])
        .select(*ORDER_KEYS, *shipping_keys, F.inline(items))
        .withColumn("quantity", read_count(F.col("quantity")))
        .dropna(subset=["sku", "quantity"])
        .groupBy(*ORDER_KEYS, *shipping_keys, "sku")
        .agg(F.sum("quantity").alias("units"))
        .groupBy(*shipping_keys, "sku")
        .agg(F.count("*").alias("order_count"), F.sum("units").alias("units"))
    )


def daily_usage(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Count requests, recommendations and orders per customer and UTC day.

    Requests with no recommendations are included. ``requests`` is the output of
    ``parse_requests``, and ``customers`` is the source table or its snapshot.
    """
    position = F.col("place")
    is_first_row = position.isNull() | (position == 0)
    usage = (
        requests.withColumn("request_day", utc_day(F.col("timestamp")))
        .select(
            "customer_id",
            "request_day",
            "async_origin",
            F.posexplode_outer(parse_options(F.col("orders"), ["order_id"])).alias(
                "place", "option"
            ),
        )
        .groupBy("customer_id", "request_day")
        .agg(
            F.count_if(is_first_row).alias("requests"),
            F.count_if(is_first_row & F.isnotnull("async_origin")).alias(
                "async_requests"
            ),
            F.count(position).alias("recommendations"),
            F.count_distinct("option.order_id").alias("distinct_orders"),
        )
    )
    customer_names = customers.select(
        F.col("id").cast("string").alias("customer_id"),
        F.col("name").alias("customer_name"),
    )
    return usage.join(customer_names, "customer_id", "left").select(
        "customer_id", "request_day", "customer_name", *usage.columns[2:]
    )


def service_mix(history: DataFrame) -> DataFrame:
    """Count how often each service is offered and ranked first, per UTC week and warehouse."""
    fields = ("warehouse_code", "carrier_code", "carrier_service_code", "option_rank")
    total_ranked_first = F.sum("ranked_first").over(
        Window.partitionBy("week_start", "warehouse_code")
    )
    return (
        select_recommendations(history, *fields)
        .filter("timestamp IS NOT NULL AND carrier_code IS NOT NULL")
        .groupBy(
            week_start(utc_day(F.col("timestamp"))).alias("week_start"),
            "warehouse_code",
            F.lower(F.trim("carrier_code")).alias("carrier"),
            "carrier_service_code",
        )
        .agg(
            F.count("*").alias("offered"),
            F.count_if(F.col("option_rank") == "1").alias("ranked_first"),
        )
        .withColumn("first_share", F.try_divide("ranked_first", total_ranked_first))
    )


def service_changes(history: DataFrame) -> DataFrame:
    """Return a row for each change in an order's best service between consecutive requests."""
    best_services = materialize(
        select_best_options(history, "carrier_service_code")
        .filter("carrier_service_code IS NOT NULL")
        .groupBy(*ORDER_KEYS, "timestamp")
        .agg(F.max("carrier_service_code").alias("service"))
    )
    return (
        Timeline.of(best_services, ORDER_KEYS, "timestamp")
        .with_columns(
            best_services, previous=max_before(F.struct("timestamp", "service"))
        )
        .filter("service != previous.service")
        .select(
            *ORDER_KEYS,
            F.col("timestamp").alias("changed_at"),
            F.col("previous.timestamp").alias("previous_at"),
            F.col("previous.service").alias("old_service"),
            F.col("service").alias("new_service"),
        )
    )


def compare_lane_transit_days(
    history: DataFrame, transit_times: DataFrame
) -> DataFrame:
    """Compare recommended transit days with the carriers' current transit times, per service."""
    active_lanes = transit_times.filter("is_deleted IS NOT TRUE")
    latest_lanes = get_max_per_key(
        active_lanes, LANE_KEYS, ["modified_datetime", "id", "time_in_transit"]
    )
    current_lanes = latest_lanes.withColumn("listed", F.lit(True))
    recommendation_counts = (
        select_recommendations(history, *LANE_KEYS, "carrier_time_in_transit")
        .groupBy(*LANE_KEYS, read_count(F.col("carrier_time_in_transit")).alias("days"))
        .agg(F.count("*").alias("rows"))
    )
    recommended_days = F.col("days")
    current_days = F.col("time_in_transit")
    conditions = {
        "no_lane": F.isnull("listed"),
        "unknown_days": F.isnotnull("listed")
        & (current_days.isNull() | recommended_days.isNull()),
        "now_slower": current_days > recommended_days,
        "now_faster": current_days < recommended_days,
        "same_days": current_days == recommended_days,
    }
    count_exprs = [
        F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        recommendation_counts.join(current_lanes, LANE_KEYS, "left")
        .groupBy("carrier_service_code")
        .agg(F.sum("rows").alias("recommendations"), *count_exprs)
    )


def refrigerant_by_temperature(history: DataFrame) -> DataFrame:
    """Summarize refrigerant (lb) in best options by box, transit days and 10°F forecast band."""
    fields = (
        "option_rank",
        "box_sku",
        "carrier_time_in_transit",
        "max_temp_f",
        "refrigerant",
    )
    keys = ["box_sku", "transit_days", "temp_band"]
    refrigerant_weights = (
        select_recommendations(history, *fields)
        .filter("option_rank = '1'")
        .select(
            "box_sku",
            read_count(F.col("carrier_time_in_transit")).alias("transit_days"),
            (F.floor(read_number(F.col("max_temp_f")) / 10) * 10)
            .cast("int")
            .alias("temp_band"),
            read_number(F.col("refrigerant")).alias("pounds"),
        )
        .dropna(subset=["transit_days", "temp_band", "pounds"])
    )
    return compute_summary_stats(refrigerant_weights, keys, "pounds").select(
        *keys,
        F.col("count").alias("recommendations"),
        *[
            F.col(stat).alias(f"{stat}_refrigerant")
            for stat in ("mean", "median", "max")
        ],
    )


def top_destinations(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return destination postal codes with at least ``min_share`` of all recommendations."""
    column = "destination_postal_code"
    return find_frequent_values(
        select_recommendations(history, column), column, min_share
    )
