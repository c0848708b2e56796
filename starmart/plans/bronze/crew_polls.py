"""Flatten polled crew roster API responses into one row per person."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when
from pyspark.sql.types import StructType

from starmart.catalog import job
from starmart.operators.json_records import flatten_records
from starmart.sources.parquet import read_table

ROSTER_SCHEMA = "number bigint, people array<struct<name: string, craft: string>>"

# Fallback payload for failed polls, and the message template for each person.
DEFAULT_ROSTER = {
    "number": 12,
    "people": [{"name": f"Crew {n}", "craft": "Unknown"} for n in range(1, 13)],
}
LINE_FORMAT = "%s is currently in space flying on the %s! Hello! :)"

FIRST_HTTP_ERROR = 400


@job
def crew_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one formatted line per poll and person, using the default roster for failed polls."""
    payload = when(col("http_status") < FIRST_HTTP_ERROR, col("payload"))
    people = flatten_records(
        read_table(spark, data_dir, "raw_crew_polls"),
        payload,
        StructType.fromDDL(ROSTER_SCHEMA),
        records="people",
        default=json.dumps(DEFAULT_ROSTER),
    )
    name = col("record.name")
    craft = col("record.craft")
    line = when(
        name.isNotNull() & craft.isNotNull(), format_string(LINE_FORMAT, name, craft)
    )
    return people.select(
        "poll_id",
        col("record_no").alias("person_no"),
        col("number").alias("people_count"),
        name,
        craft,
        "used_default",
        line.alias("line"),
    )
