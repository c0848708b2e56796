"""Bounded, deterministic samples of labelled rows for training the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from starmart.llm.texts import text_or_empty


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` distinct rows, selecting those with the smallest hashes.

    The input is prefiltered to about twice that many rows, so the final top-N task does not
    receive a full list of candidates from every partition.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    row_hash = xxhash64(*df.columns)
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int
) -> DataFrame:
    """Join a sample of the labels to the documents, returning `doc_id`, `text` and integer `label`.

    Rows with a null id or label are skipped. At most `max_labels` (id, label) pairs are broadcast.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    return texts.join(broadcast(bounded_sample(valid_labels, max_labels)), "doc_id")
