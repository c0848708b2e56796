"""Test document generators and helpers. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th he ing wh ly sh ea ed".split(),
    "de": "sch ung keit ü ä pf tz ich".split(),
    "ru": "ст но то на ен ов ни ра".split(),
}
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score kept n_words lang_pred severity secrets personal_data tokens epoch position label"
    " features doc key node digest class first shard block draw hash word bits count a.b"
).split()


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")

    def generate_word() -> str:
        separator = rng.choices([" ", ". ", ".\n"], [24, 2, 1])[0]
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + separator

    return "".join(generate_word() for _ in range(num_words)).strip()


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "12 34",
    "\U0001f600 é\x00 中文",
    "a" * 20_000,
    LONG_TEXT,
]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, and duplicate rows/IDs."""
    rows = [
        (doc_id, text, "en" if text == LONG_TEXT else None, "a")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, generate_text(1), "en", None)] * 2 + [
        (20, generate_text(2, lang="de"), "de", "b")
    ]
    return [*rows, (None, generate_text(3), "en", "b"), (None, None, None, None)]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from `make_edge_case_rows`, adding each of `CONFLICTING_COLUMNS`."""
    return table(spark, make_edge_case_rows()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def collect_by_id(df: DataFrame, column: str) -> dict:
    return {row[0]: row[1] for row in df.select("doc_id", column).collect()}


def assert_only_adds_columns(
    input_df: DataFrame, result_df: DataFrame, *added_columns: str
) -> None:
    """Assert that each added column appears once and the rows and other columns are unchanged."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_columns})
    before, after = (df.drop(*added_columns).collect() for df in (input_df, result_df))
    assert sorted(map(repr, after)) == sorted(map(repr, before))
    assert all(
        "extra" not in tuple(row) for row in result_df.select(*added_columns).collect()
    )
