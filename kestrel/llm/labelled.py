"""Draw a bounded, reproducible sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int) -> DataFrame:
    """Texts of at most `max_rows` labelled documents of up to `max_bytes` each: doc_id, text and label (0 or 1).

    The rows are the first by a hash of doc_id, so a rerun draws the same ones.
    Their ids are bounded by `max_rows` and broadcast; the documents stay where
    they are. Longer texts are left out, so that the sample has a size that is known
    beforehand. Labels other than 0 and 1 and labels without a doc_id are left out.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("label_id"))
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("label_id"), "label_id")
        .limit(max_rows)
    )
    short = docs.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
    return short.join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select("doc_id", "text", "label")


def quoted_fields(frame: DataFrame) -> str:
    """The columns of a frame as the start of a schema string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)
