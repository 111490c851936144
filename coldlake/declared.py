"""The data contract with the platform: table names, log folder layouts and JSON keys."""

# Name and catalog id of the platform database schema to load.
SOURCE_SCHEMA = "beta"
SOURCE_SCHEMA_ID = 5

DEFAULT_DATABASE = "lakehouse"

# Tables that are never loaded and are dropped from the lakehouse catalog if present.
RETIRED_TABLES = (
    "weather_forecasts",
    "ziptable",
    "tokens",
    "tokens_permissions",
    "users_customers",
    "users_tokens",
)

# Tables too large for a nightly snapshot; their recent changes are upserted by id instead.
UPSERTED_TABLES = ("orders", "carrier_ziptable")

# Lookback window for the nightly upserts, in days before the run date.
NIGHTLY_DAYS_BACK = 1

# Source table relationships as (child table, foreign key column, parent table referenced by id).
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("orders", "integration_id", "integrations"),
    ("orders", "reship_of_id", "orders"),
    ("shipments", "customer_id", "customers"),
    ("shipments", "order_id", "orders"),
)

# Allowlist of customer columns that may be exported from the platform. The others are private.
CUSTOMER_COLUMNS = (
    "id",
    "guid_id",
    "name",
    "description",
    "folder_path_name",
    "added_datetime",
    "modified_datetime",
    "is_active",
    "is_deleted",
)

# Integration columns to load.
INTEGRATION_COLUMNS = (
    "id",
    "name",
    "required_fields",
    "added_datetime",
    "modified_datetime",
)

# Shipment columns that hold a local time with a UTC offset, such as 2022-08-30T10:11:12-05:00.
SHIPMENT_OFFSET_TIMES = (
    "out_for_delivery_dttm",
    "delivered_dttm",
    "exception_dttm",
    "shipped_dttm",
    "label_created_dttm",
    "label_printed_dttm",
    "canceled_dttm",
)

# Glob for each log feed, relative to the landing root. The last three folders are yyyy/MM/dd.
REQUEST_GLOB = "_v2/request_logging/*/RECOMMENDATION_REQUEST/*/*/*/*/*.json"
SHIPMENT_INFO_GLOB = "api_requests/get-shipment-info/*/*/*/*.json"
STORE_SYNC_GLOB = "api_requests/start-store-sync/*/*/*/*.json"
SESSION_GLOB = "api_requests/start-session/*/*/*/*.json"
FAILURE_GLOB = "api_requests/failed_requests/*/*/*/*/*.json"

ENDPOINT_FEEDS = {
    "get-shipment-info": SHIPMENT_INFO_GLOB,
    "start-store-sync": STORE_SYNC_GLOB,
    "start-session": SESSION_GLOB,
}
API_FEEDS = {**ENDPOINT_FEEDS, "failed_requests": FAILURE_GLOB}
ALL_FEEDS = {"recommendation": REQUEST_GLOB, **API_FEEDS}
# Fallback feed name for files that match none of the feeds above.
OTHER_FEED = "other"

# Bronze and silver tables of the recommendation history.
HISTORY_BRONZE = "order_recommendation_history_bronze"
HISTORY_SILVER = "order_recommendation_history_silver"

# JSON keys of a logged recommendation request that are stored in bronze as string columns.
REQUEST_COLUMNS = (
    "orders_requested",
    "orders",
    "profile_id",
    "use_profile",
    "config",
    "features",
    "async_origin",
    "timestamp",
)

# JSON keys of a recommended shipping option that are stored in silver as strings.
RECOMMENDATION_FIELDS = (
    "box_insulated",
    "box_insulation_thickness_inches",
    "box_internal_dimensions",
    "box_sku",
    "box_volume",
    "box_volume_usable",
    "box_volume_usable_reduction_factor",
    "carrier_code",
    "carrier_service_code",
    "carrier_time_in_transit",
    "custom_rule_applied",
    "destination_postal_code",
    "dry_ice_volume",
    "estimated_delivery_date",
    "estimated_ship_date",
    "option_rank",
    "line_haul_code",
    "max_temp_f",
    "order_box_id",
    "order_id",
    "order_perishability_id",
    "order_rules_type",
    "order_weight",
    "origin_postal_code",
    "product_dry_ice_volume",
    "product_volume",
    "products",
    "products_unfulfillable_by_facility_total",
    "profile_settings_id",
    "recommendation_configuration_values",
    "recommended_only",
    "refrigerant",
    "saturday_delivery",
    "sunday_delivery",
    "warehouse_code",
    "warehouse_customer_internal_id",
    "weather_impact",
    "weather_impact_total",
)
