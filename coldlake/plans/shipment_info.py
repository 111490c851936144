"""Load the shipment-info API log into an append-only table, ingesting each file name once."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldlake.declared import SHIPMENT_INFO_GLOB
from coldlake.functions.evaluation import evaluate_once
from coldlake.functions.json import parse_json_object
from coldlake.functions.paths import day_folder, file_name, build_folder_pattern
from coldlake.functions.times import trailing_days
from coldlake.lake import Part, Table
from coldlake.lake.positions import written_in
from coldlake.operators.merge import filter_new_rows
from coldlake.sources.landing import Landing

log = logging.getLogger(__name__)

SHIPMENT_INFO_TABLE = "shipment_info_requests"

# Schema for a new table. Once the table exists, records are parsed with its stored schema.
INITIAL_SCHEMA = """
    input_file_name string,
    env string,
    requestTime string,
    requestParams struct<customerId: string, orderNumber: string, postalCode: string>,
    responseDetails struct<
        statusCode: string,
        responseText: struct<service: string, transitDays: string, iceLbs: string>
    >
"""


def load_shipment_info(
    table: Table, landing: Landing, run_date: date, backfill: bool = False
) -> Part:
    """Insert records for the run date and the previous day, or for all dates with ``backfill``.

    The returned part includes the inserted row count. Missing date folders are ignored.
    """
    recent_globs = [
        build_folder_pattern(SHIPMENT_INFO_GLOB, day)
        for day in trailing_days(run_date, 2)
    ]
    globs = [SHIPMENT_INFO_GLOB] if backfill else recent_globs
    inserted_part = insert_new_files(table, landing.lines(*globs))
    log.info("inserted %d rows into %s", inserted_part.rows, table.name)
    return inserted_part


def insert_new_files(table: Table, lines_df: DataFrame) -> Part:
    """Insert lines whose file name is not yet in the table, parsed with the table's schema.

    Retries land under the same file name in a later date folder, so the folder is not compared.
    A line that is not a JSON object is stored with its path and nulls in all other columns.
    """
    schema = StructType.fromDDL(INITIAL_SCHEMA)
    if table.exists():
        existing_df = table.read()
        schema = existing_df.schema
        loaded_names_df = existing_df.select(
            file_name(F.col("input_file_name")).alias("name")
        )
        lines_df = filter_new_rows(
            loaded_names_df,
            lines_df.withColumn("name", file_name(F.col("path"))),
            ["name"],
        )
    record_schema = StructType(
        [field for field in schema if field.name != "input_file_name"]
    )
    records_df = lines_df.select(
        "path",
        evaluate_once(parse_json_object(F.col("line"), record_schema)).alias("record"),
    )
    return table.append(
        records_df.select(F.col("path").alias("input_file_name"), "record.*")
    )


def flatten_calls(table: Table, inserted_part: Part) -> DataFrame:
    """Flatten the main API call fields and flag the rows inserted by the given load."""
    return table.read_files().select(
        "input_file_name",
        written_in([inserted_part]).alias("inserted"),
        "env",
        "requestTime",
        "requestParams.customerId",
        "requestParams.orderNumber",
        "responseDetails.statusCode",
        "responseDetails.responseText.service",
    )


def build_backfill_report(
    table: Table, landing: Landing, inserted_part: Part
) -> DataFrame:
    """Count the landed, backfilled and total stored records per date folder."""
    landed_df = landing.lines(SHIPMENT_INFO_GLOB).select("path")
    stored_df = table.read_files().select(
        F.col("input_file_name").alias("path"),
        written_in([inserted_part]).alias("inserted"),
    )
    return (
        landed_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(day_folder(F.col("path")).alias("folder"))
        .agg(
            F.count_if(F.col("inserted").isNull()).alias("records_read"),
            F.count_if("inserted").alias("records_inserted"),
            F.count("inserted").alias("records_after"),
        )
    )
