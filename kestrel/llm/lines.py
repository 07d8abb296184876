"""Drop lines that many documents share, such as licence notes, menus and cookie banners."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import saved, text_or_empty

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The form in which lines are compared: blanks stripped at both ends, A-Z in lower case."""
    stripped = F.btrim(line, F.lit(BLANKS))
    # lower() also folds letters outside A-Z, so it serves pure ASCII lines only.
    ascii_only = F.octet_length(stripped) == F.length(stripped)
    folded = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(ascii_only, F.lower(stripped)).otherwise(folded)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose key occurs in at least `min_documents` documents.

    Returns doc_id, text (the lines that stay, joined by line feeds), n_lines
    (before dropping) and n_dropped, one row per input row. Keys shorter than
    `min_chars` code points always stay. A null or empty text is one empty line.
    Each input row counts as a document, so rows repeated with the same doc_id
    count as often as they occur; every one of them is returned. A null doc_id
    is treated like any other. An empty table gives an empty result.

    Lines are compared by two 64-bit hashes. Counting combines within tasks
    first, and lines are marked by an ordinary join, which splits a line that a
    large share of the documents hold.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    lines = F.split("text", "\n", -1)
    key_hashes = [F.xxhash64("key").alias("h1"), F.xxhash64("key", F.lit(1)).alias("h2")]
    common = saved(
        rows.select(F.explode(F.array_distinct(F.transform(lines, line_key))).alias("key"))
        .where(F.length("key") >= min_chars)
        .select(*key_hashes)
        .groupBy("h1", "h2")
        .count()
        .where(F.col("count") >= min_documents)
        .select("h1", "h2", F.lit(True).alias("common"))
    )
    marked = (
        rows.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines).alias("position", "line"))
        .withColumn("key", line_key(F.col("line")))
        .select("doc_id", "text_hash", "position", (F.length("key") >= min_chars).alias("long"), *key_hashes)
        .join(common, ["h1", "h2"], "left")
        .select("doc_id", "text_hash", F.struct("position", (F.col("long") & F.col("common").isNotNull()).alias("drop")).alias("mark"))
    )
    drops = (
        marked.groupBy("doc_id", "text_hash")
        .agg(F.collect_set("mark").alias("marks"), F.bool_or("mark.drop").alias("any"))
        .where("any")
        .select(F.col("doc_id").alias("drop_id"), F.col("text_hash").alias("drop_hash"), F.array_sort("marks")["drop"].alias("drops"))
    )
    kept = F.array_join(F.zip_with(lines, "drops", lambda line, drop: F.when(~drop, line)), "\n")
    return rows.join(
        drops, F.col("doc_id").eqNullSafe(F.col("drop_id")) & (F.xxhash64("text") == F.col("drop_hash")), "left"
    ).select(
        "doc_id",
        F.when(F.col("drops").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("drops", lambda drop: drop)), F.lit(0)).cast("long").alias("n_dropped"),
    )
