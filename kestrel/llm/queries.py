"""Corpus jobs over the tables of a folder: each reads whole tables and returns a digest per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import audit, decontamination, exact, language, lines, mixing, near, quality, secrets, substrings, toxicity, warc
from kestrel.llm.clusters import cluster_vectors
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: its id's checksum picks one of `parts` parts."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def _sha256(text: str | Column) -> Column:
    return F.sha2(text, 256)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they cover."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out(4, 2)))
    scored = quality.score_quality(docs, model, held_out(4, 2).alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    taken = mixing.words_taken(*mixing.mix_sources(read_table(spark, sf_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that every document loses when passages of 20 words that occurred before are removed."""
    left = substrings.drop_repeated_passages(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    profiles = language.learn_languages(docs.where(~held_out(3, 1)))
    return language.identify_languages(docs, profiles, held_out(3, 1).alias("held_out"))


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines that every document loses when lines shared by ten documents or more are dropped."""
    left = lines.drop_common_lines(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and the one that stays."""
    return exact.find_exact_copies(read_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(4, 2)))
    scored = toxicity.score_toxicity(docs, model, held_out(4, 2).alias("held_out"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, their spans, and a digest of the basic kinds."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(number, kinds), _sha256(written(base)).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles, and the one that stays."""
    return near.find_near_copies(read_table(spark, sf_dir, "documents"))


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove from each source under every order of applying them."""
    return audit.audit_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what these hold, digests taken from the payloads read back."""
    path = scratch_path(spark, "warc")
    warc.archive_pages(read_table(spark, sf_dir, "pages"), path)
    records = warc.read_archive(spark, path).where(F.col("record_type").isin("response", "revisit"))
    stored = F.col("record_type") == "response"

    def page(record: str) -> Column:
        return F.regexp_extract(record, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every embedding after three rounds with 16 centroids, and how tight the clusters are."""
    assigned, clusters = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    total = clusters.agg(F.sum("inertia").alias("inertia"))
    described = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), _sha256(F.array_join("centroid", ",")).alias("centroid_sha256")
    )
    # One row per centroid, and one in all.
    of_cluster = F.broadcast(described.join(total))
    return assigned.join(of_cluster, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
