"""Business and operational report tables, rebuilt from the output of the nightly run."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame

from coldlake.analytics import advice, models, shipments
from coldlake.declared import HISTORY_BRONZE, HISTORY_SILVER
from coldlake.functions.json import string_struct_type
from coldlake.functions.text import read_amount, read_flag, read_whole
from coldlake.functions.times import read_clock, read_date
from coldlake.lake import Lake
from coldlake.lake.publishing import publish
from coldlake.operators.recommendations import parse_requests
from coldlake.operators.schemas import create_empty_df
from coldlake.operators.text import ColumnParsers, parse_columns
from coldlake.operators.unions import union_with_labels
from coldlake.quality import history
from coldlake.quality.totals import compute_control_totals

_read_int = partial(read_whole, data_type="int")


def _identity(text: Column) -> Column:
    return text


# The bronze string columns used by the reports, mapped to their parsers.
CUSTOMER_PARSERS: ColumnParsers = {"id": read_whole, "name": _identity}
SHIPMENT_PARSERS: ColumnParsers = {
    "id": read_whole,
    "order_id": read_whole,
    "warehouse_id": read_whole,
    "carrier_code_id": read_whole,
    "carrier_service_code_id": read_whole,
    "line_haul_id": read_whole,
    "estimated_ship_date": read_date,
    "estimated_delivery_date": read_date,
    "estimated_tnt": _read_int,
    "observed_tnt": _read_int,
    "weight": read_amount,
    "weather_impact": read_amount,
    "is_deleted": read_flag,
    "created_dttm": read_clock,
    "shipped_dttm": _identity,
    "delivered_dttm": _identity,
    "tracking_scan_history": _identity,
}
TRANSIT_TIME_PARSERS: ColumnParsers = {
    "id": read_whole,
    **dict.fromkeys(advice.LANE_KEYS, _identity),
    "time_in_transit": _read_int,
    "is_deleted": read_flag,
    "modified_datetime": read_clock,
}


@dataclass(frozen=True)
class ReportInputs:
    """Lake tables exposed as the input DataFrames that the reports expect."""

    lake: Lake
    cutoff: date
    any_root: bool

    @property
    def bronze(self) -> DataFrame:
        return self.lake.table(HISTORY_BRONZE).read()

    @property
    def requests(self) -> DataFrame:
        return parse_requests(self.bronze, self.any_root)

    @property
    def options(self) -> DataFrame:
        return self.lake.table(HISTORY_SILVER).read()

    @property
    def customers(self) -> DataFrame:
        return self._typed("customers", CUSTOMER_PARSERS)

    @property
    def shipments(self) -> DataFrame:
        return self._typed("shipments", SHIPMENT_PARSERS)

    @property
    def transit_times(self) -> DataFrame:
        return self._typed("carrier_ziptable", TRANSIT_TIME_PARSERS)

    def _typed(self, name: str, parsers: ColumnParsers) -> DataFrame:
        """Read and parse a table. Empty sources are never written, so treat missing as empty."""
        table = self.lake.table(name)
        df = (
            table.read()
            if table.exists()
            else create_empty_df(table.spark, string_struct_type(parsers))
        )
        return parse_columns(df.select(*parsers), parsers)


ReportBuilders = Mapping[str, Callable[[ReportInputs], DataFrame]]

# Analyst-facing reports. These produce exact results rather than estimates.
BUSINESS_REPORTS: ReportBuilders = {
    "recommendations_typed": lambda inputs: advice.flatten_recommendations(
        inputs.options
    ),
    "recommendation_product_demand": lambda inputs: advice.product_demand(
        inputs.options
    ),
    "customer_daily_usage": lambda inputs: advice.daily_usage(
        inputs.requests, inputs.customers
    ),
    "carrier_service_mix": lambda inputs: advice.service_mix(inputs.options),
    "recommendation_changes": lambda inputs: advice.service_changes(inputs.options),
    "unanswered_orders": lambda inputs: history.unanswered_orders(inputs.bronze),
    "recommendation_lane_check": lambda inputs: advice.compare_lane_transit_days(
        inputs.options, inputs.transit_times
    ),
    "refrigerant_by_temperature": lambda inputs: advice.refrigerant_by_temperature(
        inputs.options
    ),
    "shipment_recommendation_outcome": (
        lambda inputs: shipments.recommendation_outcome(
            inputs.shipments, inputs.options
        )
    ),
    "shipment_delivery_performance": lambda inputs: shipments.delivery_performance(
        inputs.shipments
    ),
    "shipment_scan_events": lambda inputs: shipments.scan_events(inputs.shipments),
}

REPORTS: ReportBuilders = {
    **BUSINESS_REPORTS,
    "hot_destinations": lambda inputs: advice.top_destinations(inputs.options),
    "predicted_transit_days": lambda inputs: models.predict_transit_days(
        inputs.shipments, inputs.cutoff
    ),
    "late_delivery_risk": lambda inputs: models.predict_late_delivery(
        inputs.shipments, inputs.cutoff
    ),
    "ingest_run_ledger": lambda inputs: history.summarize_ingest_runs(inputs.requests),
    "ingest_lag": lambda inputs: history.estimate_ingest_lag(inputs.requests),
    "repeated_requests": lambda inputs: history.find_duplicate_requests(inputs.bronze),
    "field_profile": lambda inputs: history.profile_recommendation_fields(
        inputs.options
    ),
}


def publish_reports(
    lake: Lake,
    cutoff: date,
    report_names: Sequence[str] | None = None,
    any_root: bool = False,
) -> DataFrame:
    """Rebuild reports as gold tables and return their row counts.

    Args:
        lake: A lake populated by a nightly run.
        cutoff: Models train on shipments before this date and score those on or after it.
        report_names: Reports to rebuild. Defaults to all ``REPORTS``.
        any_root: Must match the ``HistorySettings`` value used to build silver.
    """
    report_names = list(REPORTS if report_names is None else report_names)
    if unknown := sorted(set(report_names) - set(REPORTS)):
        raise ValueError(f"no such report: {', '.join(unknown)}")
    inputs = ReportInputs(lake, cutoff, any_root)
    return publish(
        lake, {name: partial(REPORTS[name], inputs) for name in report_names}
    )


def compute_published_totals(lake: Lake, report_names: Sequence[str]) -> DataFrame:
    """Compute control totals for published gold tables, with the table name in ``report``."""
    totals = {
        name: compute_control_totals(lake.catalog.read(name)) for name in report_names
    }
    return union_with_labels(totals, "report")
