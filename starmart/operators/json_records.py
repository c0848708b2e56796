"""Flatten JSON responses that contain an array of records."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    from_json,
    isnull,
    json_array_length,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def flatten_records(
    df: DataFrame, payload: Column, schema: StructType, records: str, default: str
) -> DataFrame:
    """Parse each JSON `payload` and explode the array named by `records` into one row per element.

    A payload is valid if it is a single JSON object with every field of `schema` present and
    correctly typed. Invalid payloads fall back to the JSON string `default`. Adds `used_default`,
    the payload's other fields, a 1-based `record_no` and the `record` struct.
    """
    # Spark stops parsing after the first value, so append a sentinel to detect trailing garbage.
    wrapped = concat(lit('{"body":'), payload, lit(',"complete":true}'))
    envelope_schema = StructType.fromDDL("complete boolean, damaged string").add(
        "body", schema
    )
    body = col("_parsed.body")
    checks = [
        col("_parsed.complete"),
        # Malformed text may parse inside an object or an array, but only a single complete value
        # parses inside both.
        json_array_length(concat(lit("["), payload, lit("]"))) == 1,
        col("_parsed.damaged").isNull(),
        *(body[name].isNotNull() for name in schema.names),
        ~exists(body[records], isnull),
    ]
    resolved_body = when(
        col("used_default"), from_json(lit(default), schema)
    ).otherwise(body)
    header_fields = [name for name in schema.names if name != records]
    return (
        df.withColumn(
            "_parsed", from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "used_default", ~coalesce(reduce(operator.and_, checks), lit(False))
        )
        .select(
            *df.columns,
            "used_default",
            *(resolved_body[name].alias(name) for name in header_fields),
            posexplode(resolved_body[records]).alias("record_no", "record"),
        )
        .withColumn("record_no", col("record_no") + 1)
    )
