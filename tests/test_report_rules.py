"""Test the reports on small synthetic inputs against hand-calculated results."""

import json
from datetime import date

from coldlake.analytics import advice, shipments
from coldlake.declared import HISTORY_BRONZE, HISTORY_SILVER
from coldlake.operators.recommendations import parse_requests, to_silver
from coldlake.plans.reports import publish_reports
from coldlake.quality.totals import compute_control_totals
from tests.support import assert_rows, create_bronze_df, naive_datetime, create_df, utc

NOON = "2022-09-30 12:00:00"


def asked(*options, at=NOON, **request):
    """Build a request whose options default to order_id 1 and option_rank 1."""
    orders = [
        option and {"order_id": 1, "option_rank": 1, **option} for option in options
    ]
    return {"timestamp": at, "orders": orders, **request}


def test_typed_values_are_parsed_strictly(spark):
    def make_option(rank, insulated, ship_date, max_temp_f):
        names = ("option_rank", "box_insulated", "estimated_ship_date", "max_temp_f")
        return dict(zip(names, (rank, insulated, ship_date, max_temp_f), strict=True))

    options = [
        make_option(2, True, "2022-02-28", -3.5),
        make_option("2", "TRUE", "2022-02-28", "-3.50"),
        make_option(" 2", "yes", "2022-02-30", "1e2"),
        make_option(1234567890, 1, "2022-2-3", ".5"),
        None,
    ]
    typed = advice.flatten_recommendations(
        create_bronze_df(spark, asked(*options))
    ).select(*options[0])
    assert_rows(typed, *[(2, True, date(2022, 2, 28), -3.5)] * 2, *[(None,) * 4] * 3)


def test_box_fill_requires_positive_usable_volume(spark):
    volumes = [(3, "4"), (0, 4), (3, 0), (3, -4), ("N/A", 4)]
    options = [
        {"product_dry_ice_volume": used, "box_volume_usable": usable}
        for used, usable in volumes
    ]
    fill_ratios = advice.flatten_recommendations(
        create_bronze_df(spark, asked(*options))
    ).select("box_fill")
    assert_rows(fill_ratios, *zip([0.75, 0.0, None, None, None]))


def test_product_demand_uses_latest_top_ranked_option_per_order(spark):
    def make_option(warehouse, *items, **overrides):
        products = [{"sku": sku, "quantity": quantity} for sku, quantity in items]
        return {"warehouse_code": warehouse, "products": products, **overrides}

    tied_request = asked(
        make_option("A", ("ice", 50)),
        make_option("B", ("ice", 1), ("ice", "2")),
        make_option(None, ("ice", 9)),
    )
    bronze = create_bronze_df(
        spark,
        *[
            tied_request,
            tied_request,
            asked(make_option("Z", ("ice", 70)), at="2022-09-30 11:00:00"),
        ],
        asked(make_option("Z", ("ice", 80), option_rank=2), at="2022-09-30 13:00:00"),
        asked(
            make_option("B", ("ice", 10), ("ice", -1), ("fish", 1.5), (None, 4)),
            customer=18,
        ),
        asked(make_option(None, ("Ice", 0), order_id=2)),
        asked(make_option("Z", ("ice", 90), order_id=3), at="unknown"),
    )
    assert_rows(
        advice.product_demand(bronze),
        ("B", None, "ice", 2, 13),
        (None, None, "Ice", 1, 0),
    )


def test_daily_usage_groups_by_utc_date_and_counts_requests_without_options(spark):
    bronze = create_bronze_df(
        spark,
        asked(
            {"order_id": 7},
            {"order_id": "7"},
            {"order_id": 7.0},
            None,
            at="2022-09-29T22:00:00-05:00",
        ),
        asked(async_origin=""),
        asked({"order_id": 7}, at="unknown"),
        asked(customer="017"),
    )
    customers = create_df(spark, "id bigint, name string", (17, " Shop "), (18, "idle"))
    assert_rows(
        advice.daily_usage(parse_requests(bronze), customers),
        ("17", date(2022, 9, 30), " Shop ", 2, 1, 4, 2),
        ("17", None, " Shop ", 1, 0, 1, 1),
        ("017", date(2022, 9, 30), None, 1, 0, 0, 0),
    )


def test_service_shares_are_per_utc_week_and_null_without_top_ranked_options(spark):
    def make_option(carrier, service, rank=1):
        return {
            "carrier_code": carrier,
            "carrier_service_code": service,
            "option_rank": rank,
        }

    sunday_options = [
        make_option(" UPS ", "air"),
        make_option("ups", "air"),
        make_option("ups", "air"),
        make_option("ups", "AIR"),
    ]
    bronze = create_bronze_df(
        spark,
        asked(
            *sunday_options,
            make_option("ups", "air", 2),
            make_option(None, "air"),
            at="2022-09-26T01:00:00+02:00",
        ),
        asked(make_option("ups", "air", 2), at="2022-09-26 00:00:00"),
        asked(make_option("ups", "air"), at=None),
    )
    assert_rows(
        advice.service_mix(bronze),
        (date(2022, 9, 19), None, "ups", "air", 4, 3, 0.75),
        (date(2022, 9, 19), None, "ups", "AIR", 1, 1, 0.25),
        (date(2022, 9, 26), None, "ups", "air", 1, 0, None),
    )


def test_reverting_to_earlier_service_counts_as_change(spark):
    def make_request(hour, *services, **request):
        options = [{"carrier_service_code": service} for service in services]
        return asked(*options, at=f"2022-09-30 {hour}:00:00", **request)

    requests = [
        make_request(15, "air"),
        make_request(10, "air"),
        make_request(11, "air"),
        make_request(12, "air", "ground"),
    ]
    bronze = create_bronze_df(
        spark, *requests, make_request(13, None), make_request(14, "boat", customer=18)
    )
    assert_rows(
        advice.service_changes(bronze),
        ("17", "1", utc("2022-09-30 12:00"), utc("2022-09-30 11:00"), "air", "ground"),
        ("17", "1", utc("2022-09-30 15:00"), utc("2022-09-30 12:00"), "ground", "air"),
    )


def make_lane_option(destination, transit_days):
    return dict(
        zip(advice.LANE_KEYS, ("air", "1", destination)),
        carrier_time_in_transit=transit_days,
    )


def test_recommended_transit_days_are_compared_with_current_lane_record(spark):
    early = naive_datetime("2022-09-01")
    late = naive_datetime("2022-09-02")
    lanes = [
        *[(1, "a", 9, None, late), (2, "a", 3, None, late), (3, "a", 9, False, early)],
        *[(4, "a", 9, False, None), (5, "a", 9, True, naive_datetime("2022-09-03"))],
        *[
            (6, "b", None, False, late),
            (7, "c", 3, True, late),
            (8, None, 3, False, late),
        ],
    ]
    schema = """
        id bigint, destination_postal_code string, time_in_transit int, is_deleted boolean,
        modified_datetime timestamp_ntz, carrier_service_code string, origin_postal_code string
    """
    recommendations = [
        ("c", 3),
        (None, 3),
        ("b", 3),
        ("a", "3.0"),
        ("a", 2),
        *[("a", 10)] * 3,
        *[("a", "3")] * 4,
    ]
    assert_rows(
        advice.compare_lane_transit_days(
            create_bronze_df(
                spark,
                asked(*(make_lane_option(*option) for option in recommendations), None),
            ),
            create_df(spark, schema, *[(*lane, "air", "1") for lane in lanes]),
        ),
        ("air", 12, 2, 2, 1, 3, 4),
        (None, 1, 1, 0, 0, 0, 0),
    )


def test_reports_parse_legacy_formats_and_treat_missing_tables_as_empty(spark, lake):
    bronze = create_bronze_df(
        spark, asked(make_lane_option("a", 3), make_lane_option("b", 0))
    )
    lake.table(HISTORY_BRONZE).overwrite(bronze)
    lake.table(HISTORY_SILVER, "silver").overwrite(to_silver(bronze))
    names = [
        "id",
        "time_in_transit",
        *reversed(advice.LANE_KEYS),
        "is_deleted",
        "modified_datetime",
    ]
    lanes = [
        ("nan", "2", "a"),
        (None, "3.0", "a"),
        ("9223372036854775807", "-1", "b"),
        ("9", "5", "b"),
    ]
    legacy_rows = [(*lane, "1", "air", "False", "NaT") for lane in lanes]
    schema = ", ".join(f"{name} string" for name in names)
    lake.table("carrier_ziptable").overwrite(create_df(spark, schema, *legacy_rows))
    expected_counts = {
        "recommendation_lane_check": 1,
        "customer_daily_usage": 1,
        "shipment_scan_events": 0,
    }
    assert_rows(
        publish_reports(lake, date(2022, 9, 1), list(expected_counts)),
        *expected_counts.items(),
    )
    assert_rows(
        lake.catalog.read("recommendation_lane_check"), ("air", 2, 0, 0, 0, 1, 1)
    )


def test_control_totals_for_each_data_type(spark):
    schema = "s string, f boolean, d date, t timestamp, c timestamp_ntz, n bigint, x double, e int"
    row = (
        "é😀",
        True,
        date(1970, 1, 3),
        utc("1970-01-01 00:00:01.9"),
        naive_datetime("1970-01-01 01:00"),
    )
    df = create_df(spark, schema, *[(*row, 2**62, 0.25, None)] * 2, (None,) * 8)
    totals = {"s": 4, "f": 2, "d": 345_600, "t": 2, "c": 7200, "n": 2**63, "x": 0.5}
    assert_rows(
        compute_control_totals(df),
        *[(name, 3, 1, float(total)) for name, total in totals.items()],
        ("e", 3, 3, 0.0),
    )


def test_on_time_delivery_uses_local_date_and_transit_time_uses_utc(spark):
    sunday = date(2022, 9, 25)
    due_date = date(2022, 9, 27)
    schema = """
        carrier_service_code_id bigint, is_deleted boolean, estimated_ship_date date,
        estimated_delivery_date date, shipped_dttm string, delivered_dttm string
    """
    shipments_df = create_df(
        spark,
        schema,
        (
            1,
            None,
            sunday,
            due_date,
            "2022-09-27T23:30:00-04:00",
            "2022-09-27T23:30:00-08:00",
        ),
        (
            1,
            False,
            sunday,
            due_date,
            "2022-09-27T23:30:00+00:00",
            "2022-09-28T00:30:00+02:00",
        ),
        (1, False, sunday, None, None, "2022-09-28T00:30:00.5+02:00"),
        (
            1,
            False,
            sunday,
            due_date,
            "2022-09-26T10:00:00+00:00",
            "2022-09-27T10:00:00",
        ),
        (1, True, sunday, due_date, None, "2022-09-27T10:00:00+00:00"),
        (None, False, None, due_date, None, "2022-09-27T10:00:00Z"),
    )
    assert_rows(
        shipments.delivery_performance(shipments_df),
        (1, date(2022, 9, 19), 4, 3, 1, 1, 1.5),
        (None, None, 1, 0, 0, 0, None),
    )


def test_scan_events_preserve_position_local_time_and_utc_time(spark):
    scan = {"status": "out", "time": "2022-09-30T23:10:11.5-05:30", "facility": 7}
    histories = [
        [scan, scan, None, {"time": "2022-09-30 23:10:11"}],
        scan,
        [],
        [scan, 1],
    ]
    payloads = [*map(json.dumps, histories), json.dumps([scan])[:-1], None]
    parsed_scan = (
        "out",
        "7",
        naive_datetime("2022-09-30 23:10:11.5"),
        utc("2022-10-01 04:40:11.5"),
    )
    assert_rows(
        shipments.scan_events(
            create_df(
                spark, "id bigint, tracking_scan_history string", *enumerate(payloads)
            )
        ),
        *[(*scan_key, *parsed_scan) for scan_key in [(0, 1), (0, 2), (1, 1)]],
        *[(0, position, None, None, None, None) for position in (3, 4)],
    )
