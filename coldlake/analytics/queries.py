"""Run the reports and models on an export. Analyst tables are written to a scratch lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldlake.analytics import advice, failures, models, orders, shipments
from coldlake.declared import FAILURE_GLOB
from coldlake.operators.failures import parse_failed_calls
from coldlake.operators.recommendations import parse_requests
from coldlake.runtime import repartition_if_small
from coldlake.sources.export import EXPORT_DATE, Export

# The models score shipments from the export's last month and train on all earlier ones.
MODEL_CUTOFF = EXPORT_DATE.replace(day=1)


def recommendations_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recommendation history as a flat, typed table with the box fill ratio."""
    export = Export(spark, data_dir)
    table = export.lake().table("recommendations_typed", "silver")
    return table.overwrite(advice.flatten_recommendations(export.history()))


def recommendation_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product units that each warehouse should ship per day."""
    return advice.product_demand(Export(spark, data_dir).history())


def customer_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's daily usage of the recommendation service."""
    export = Export(spark, data_dir)
    return advice.daily_usage(
        parse_requests(export.history()), export.table("src_customers")
    )


def carrier_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each carrier service is offered and ranked first, per warehouse and week."""
    return advice.service_mix(Export(spark, data_dir).history())


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in an order's best service between requests."""
    return advice.service_changes(Export(spark, data_dir).history())


def recommendation_lane_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare past recommendations' transit days with the carriers' current transit times."""
    export = Export(spark, data_dir)
    return advice.compare_lane_transit_days(
        export.history(), export.table("src_carrier_ziptable")
    )


def refrigerant_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recommended refrigerant by box, transit days and forecast temperature."""
    return advice.refrigerant_by_temperature(Export(spark, data_dir).history())


def approx_hot_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent destination postal codes in the history, with approximate counts."""
    return advice.top_destinations(Export(spark, data_dir).history())


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the status history that the upsert overwrites, using overlapping extracts."""
    return orders.status_history(Export(spark, data_dir).table("order_extracts"))


def order_reship_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the original order for each replacement order."""
    return orders.find_reship_roots(Export(spark, data_dir).table("src_orders"))


def shipment_recommendation_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shipment to the latest recommendation as of its creation time."""
    export = Export(spark, data_dir)
    return shipments.recommendation_outcome(
        export.table("src_shipments"), export.history()
    )


def shipment_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly on-time deliveries and transit hours per carrier service."""
    return shipments.delivery_performance(
        Export(spark, data_dir).table("src_shipments")
    )


def shipment_scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with one row per tracking scan."""
    export = Export(spark, data_dir)
    table = export.lake().table("shipment_scans", "silver")
    return table.overwrite(
        shipments.scan_events(repartition_if_small(export.table("src_shipments")))
    )


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages per endpoint: five or more failed calls with no gap over ten minutes."""
    return failures.find_failure_bursts(
        parse_failed_calls(Export(spark, data_dir).landing().lines(FAILURE_GLOB))
    )


def transit_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the actual transit days for each new shipment."""
    return models.predict_transit_days(
        Export(spark, data_dir).table("src_shipments"), cutoff
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery for each new shipment."""
    return models.predict_late_delivery(
        Export(spark, data_dir).table("src_shipments"), cutoff
    )
