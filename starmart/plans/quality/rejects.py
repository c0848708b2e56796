"""Audit which bronze rows the cleaners keep or reject, and quarantine the rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from starmart.catalog import job
from starmart.operators.quality import union_reports
from starmart.operators.rows import is_complete, deduplicate_by_key, count_by
from starmart.plans.extracts import REQUIRED_IDS
from starmart.plans.silver import cleaners
from starmart.session import run_concurrently
from starmart.sources.parquet import overwrite_table, read_table

KEPT = "kept"
DUPLICATE_KEY = "duplicate_key"
MISSING_VALUE = "missing_value"

# Extract -> (standardisation function, deduplication key, whether the retained row must have no
# missing values).
_DEDUP_RULES = {
    "raw_customers": (cleaners.standard_customers, "customer_id", True),
    "raw_geolocation": (cleaners.standard_geolocation, "zip_prefix", False),
    "raw_sellers": (cleaners.standard_sellers, "seller_id", False),
}
_LINEAGE_COLUMNS = {
    "source_file": "_metadata.file_path",
    "source_row": "_metadata.row_index",
}


@job
def quarantine_rejects(
    spark: SparkSession, bronze_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows rejected from silver and return row counts by outcome.

    Each extract gets a quarantine table of the same name with the raw values, the `outcome`
    and lineage columns for the source file and row index.
    """

    def quarantine_extract(extract: str) -> DataFrame:
        lineage_columns = {name: col(field) for name, field in _LINEAGE_COLUMNS.items()}
        raw = read_table(spark, bronze_dir, extract).withColumns(lineage_columns)
        rejects = overwrite_table(
            _find_rejected_rows(raw, extract), quarantine_dir, extract
        )
        kept_count = rejects.agg(lit(KEPT), lit(raw.count()) - count("*"))
        return count_by(rejects, "outcome").union(kept_count)

    outcome_counts = union_reports(
        run_concurrently(spark, [*_DEDUP_RULES, *REQUIRED_IDS], quarantine_extract)
    )
    return outcome_counts.where(col("row_count") > 0)


def _find_rejected_rows(raw: DataFrame, extract: str) -> DataFrame:
    if extract in REQUIRED_IDS:
        missing_id_rows = raw.where(~is_complete(raw, REQUIRED_IDS[extract]))
        return missing_id_rows.withColumn("outcome", lit(MISSING_VALUE))

    standardise, key, must_be_complete = _DEDUP_RULES[extract]
    # The lineage columns come last, so they only break ties between otherwise identical rows.
    # They also form a unique join key, which avoids skew below even with hot deduplication keys.
    deduplicated = deduplicate_by_key(standardise(raw, *_LINEAGE_COLUMNS), [key])
    is_valid = (
        is_complete(deduplicated, deduplicated.columns)
        if must_be_complete
        else lit(True)
    )
    outcome = when(is_valid, KEPT).otherwise(MISSING_VALUE).alias("outcome")
    return (
        raw.join(
            deduplicated.select(*_LINEAGE_COLUMNS, outcome),
            list(_LINEAGE_COLUMNS),
            "left",
        )
        .fillna({"outcome": DUPLICATE_KEY})
        .where(col("outcome") != KEPT)
        .select(*raw.columns, "outcome")
    )
