"""Micro-batch jobs over streams of tracker lines ``(src_file, line)``.

Per-file counts reuse the batch operators inside ``foreachBatch`` and group by
``src_file``; the file source never splits a file across batches, so the
counts of a file are the same whether a batch holds one file or many.

Every sink is idempotent by batch id: each batch overwrites its own
``batch_id=N`` folder, so a batch replayed after a failure replaces its
earlier attempt instead of adding to it. Running state (totals kept across
batches) lives in Spark's state store under the query checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.text import has_text, is_decimal_integer
from kestrel.operators import weblog
from kestrel.session import join_path


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _batch_folder(output: str, batch_id: int) -> str:
    return join_path(output, f"batch_id={batch_id}")


def per_batch(
    stream: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame],
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a batch transform to each micro-batch and write it to ``output/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch, batch_id).write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """Everything written by :func:`per_batch`, with its ``batch_id``."""
    return spark.read.parquet(output)


def read_latest_batch(spark: SparkSession, output: str) -> DataFrame:
    """The rows written by the last batch (for sinks that emit a full snapshot per batch)."""
    everything = spark.read.parquet(output)
    latest = everything.agg(F.max("batch_id")).first()[0]
    return everything.where(F.col("batch_id") == latest).drop("batch_id")


def word_counts_per_batch(
    lines: DataFrame, output: str, checkpoint: str, col: str = "line", **trigger
) -> StreamingQuery:
    """Word counts of each micro-batch alone (split on single spaces), one folder per batch."""
    from kestrel.operators.text import word_count

    return per_batch(lines, lambda b, _: word_count(b.select(F.col(col).alias("text"))), output, checkpoint, **trigger)


def file_word_counts(lines: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Word counts of each arriving text file alone (lines split on single spaces, empty
    words kept), ``(src_file, word, count)`` per batch."""

    def count(batch: DataFrame, _: int) -> DataFrame:
        words = batch.select("src_file", F.explode(F.split(F.col("line"), " ", -1)).alias("word"))
        return words.groupBy("src_file", "word").agg(F.count("*").alias("count"))

    return per_batch(lines, count, output, checkpoint, **trigger)


def archive_lines(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append every streamed line to a Parquet table (exactly once, through the file sink log)."""
    writer = (
        lines.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def _valid_lines(batch: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Parsed valid tracker lines with ``src_file`` kept."""
    fields = weblog.tab_fields("line")
    valid = F.coalesce(has_text("line"), F.lit(False)) & (F.size(fields) > 20)
    parsed = batch.select("src_file", fields.alias("_f"), valid.alias("_ok")).where("_ok")
    cols = [F.col("src_file"), F.substring(F.get("_f", 17), 1, 10).alias("day")]
    cols += [F.get("_f", weblog.TRACK_LOG_LAYOUT[k]).alias(k) for k in keep]
    return parsed.select(*cols)


def file_url_counts(batch: DataFrame) -> DataFrame:
    """Page views per (file, url) of one batch."""
    return (
        _valid_lines(batch, ("url",))
        .where(has_text("url"))
        .groupBy("src_file", "url")
        .agg(F.count("*").alias("n"))
    )


def per_file_url_counts(lines: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    return per_batch(lines, lambda b, _: file_url_counts(b), output, checkpoint, **trigger)


def _has_entries(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder``, on any storage that Spark reaches, exists and is not empty."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(path) and len(fs.listStatus(path)) > 0


def recoverable_url_counts(lines: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Per-file url counts appended with their batch id; resumes from ``checkpoint``.

    Starting over an existing output without its checkpoint would number
    batches from 0 again and mix two runs, so it is refused.
    """
    spark = lines.sparkSession
    if _has_entries(spark, output) and not _has_entries(spark, join_path(checkpoint, "offsets")):
        raise FileExistsError(f"{output} holds results but {checkpoint} has no progress; refusing to start over")
    return per_batch(lines, lambda b, _: file_url_counts(b), output, checkpoint, **trigger)


def running_url_counts(
    lines: DataFrame, output: str, checkpoint: str, mode: str = "complete", **trigger
) -> StreamingQuery:
    """Running page-view total per url, kept in the state store for ever.

    ``complete`` re-emits every url each batch; ``update`` emits only the urls
    whose total changed, for very many urls.
    """
    valid = (
        lines.select(weblog.tab_fields("line").alias("_f"), "line")
        .where(F.coalesce(has_text("line"), F.lit(False)) & (F.size("_f") > 20))
        .select(F.get("_f", 1).alias("url"))
        .where(has_text("url"))
    )
    totals = valid.groupBy("url").agg(F.count("*").alias("total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    writer = totals.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger.get("available_now", True), trigger.get("interval")).start()


def running_totals(spark: SparkSession, output: str, key: str, value: str, mode: str = "complete") -> DataFrame:
    """Current totals from a running-count sink (latest snapshot, or latest value per key)."""
    if mode == "complete":
        return read_latest_batch(spark, output)
    rows = spark.read.parquet(output)
    best = rows.groupBy(key).agg(F.max(F.struct("batch_id", value)).alias("_m"))
    return best.select(key, F.col(f"_m.{value}").alias(value))


# Largest block list, in visitor ids, joined as a broadcast table. At a few
# dozen bytes per id this keeps the broadcast hash table within a few MB; a
# longer list, or one given as a DataFrame, is joined without a hint and left
# to the optimizer's size statistics.
BROADCAST_BLOCK_LIMIT = 100_000


def _block_table(spark: SparkSession, blocked: Sequence[str] | DataFrame, limit: int) -> DataFrame:
    if isinstance(blocked, DataFrame):
        return blocked.select(F.col("guid").cast("string").alias("guid"))
    ids = sorted(set(blocked))
    table = spark.createDataFrame([(g,) for g in ids], "guid string")
    return F.broadcast(table) if len(ids) <= limit else table


def blocked_visitor_counts(
    lines: DataFrame,
    blocked: Sequence[str] | DataFrame,
    output: str,
    dropped_output: str,
    checkpoint: str,
    broadcast_limit: int = BROADCAST_BLOCK_LIMIT,
    **trigger,
) -> StreamingQuery:
    """Valid lines per (file, guid) with blocked guids removed; dropped lines per file go to a side table.

    The block list is given by the user, either as visitor ids or as a
    DataFrame with a ``guid`` column. A list of at most ``broadcast_limit``
    ids is joined as a broadcast table; anything larger is an ordinary join.
    The table is built once and reused by every batch. The running total of
    dropped lines is the sum of the side table, so it survives restarts.
    """
    block = _block_table(lines.sparkSession, blocked, broadcast_limit)

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = _valid_lines(batch, ("guid",)).persist()
        kept = valid.join(block, "guid", "left_anti")
        dropped = valid.join(block, "guid", "left_semi")
        kept.groupBy("src_file", "guid").agg(F.count("*").alias("n")).write.mode("overwrite").parquet(
            _batch_folder(output, batch_id)
        )
        dropped.groupBy("src_file").agg(F.count("*").alias("dropped")).write.mode("overwrite").parquet(
            _batch_folder(dropped_output, batch_id)
        )
        valid.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger.get("available_now", True), trigger.get("interval")).start()


def dropped_total(spark: SparkSession, dropped_output: str) -> int:
    rows = spark.read.parquet(dropped_output)
    return int(rows.agg(F.sum("dropped")).first()[0] or 0)


def sql_per_batch(
    lines: DataFrame, view: str, statement: str, output: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Run a SQL statement over each batch exposed as ``view``; an error in it fails the query."""

    def run(batch: DataFrame, _: int) -> DataFrame:
        batch.createOrReplaceTempView(view)
        return batch.sparkSession.sql(statement)

    return per_batch(lines, run, output, checkpoint, **trigger)


# Valid lines and distinct visitors per file of a batch view named ``track_batch``.
FILE_VISITORS_SQL = r"""
SELECT src_file, count(*) AS lines, count(DISTINCT f[5]) AS visitors
FROM (
    SELECT src_file, split(line, '\t', -1) AS f
    FROM track_batch
    WHERE line RLIKE '\\S' AND size(split(line, '\t', -1)) > 20
)
GROUP BY src_file
"""


def key_mod_counts(lines: DataFrame, output: str, checkpoint: str, modulus: int = 10, **trigger) -> StreamingQuery:
    """Lines per (file, record id mod ``modulus``) for lines whose first field is an integer."""

    def count(batch: DataFrame, _: int) -> DataFrame:
        first = F.substring_index(F.col("line"), "\t", 1)
        # Digit by digit, so integers of any length keep their key.
        digits = F.split(F.regexp_replace(first, "[^0-9]", ""), "")
        rest = F.aggregate(digits, F.lit(0).cast("long"), lambda r, d: (r * 10 + F.coalesce(d.try_cast("long"), F.lit(0))) % modulus)
        key = F.pmod(F.when(first.startswith("-"), -rest).otherwise(rest), F.lit(modulus)).cast("int")
        keyed = batch.where(is_decimal_integer(first)).select("src_file", key.alias("key"))
        return keyed.where(F.col("key").isNotNull()).groupBy("src_file", "key").agg(F.count("*").alias("n"))

    return per_batch(lines, count, output, checkpoint, **trigger)


def table_key_counts(rows: DataFrame, table: str, key: str, output: str, checkpoint: str, modulus: int = 10, **trigger) -> StreamingQuery:
    """Rows per (table, CRC-32 of the text ``key`` mod ``modulus``), counted anew in each batch.

    Rows without a key are counted under a null key.
    """

    def count(batch: DataFrame, _: int) -> DataFrame:
        hashed = (F.crc32(F.col(key).cast("binary")) % modulus).cast("int")
        return batch.groupBy(table, hashed.alias("key")).agg(F.count("*").alias("n"))

    return per_batch(rows, count, output, checkpoint, **trigger)


def daily_traffic_stream(lines: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Daily PV and UV kept current as lines arrive, late lines updating their day.

    Spark's state store remembers which visitors each day has had, and lets a
    visitor through only the first time. Every batch writes what it adds to its days;
    :func:`read_daily_traffic` sums these rows, so a batch costs what it brings,
    however long the stream has run.
    """
    parsed = weblog.parse_track_log(lines)
    # The state store needs the lines dealt by visitor. Both parts take the same columns of that one shuffle, so Spark reads the files once.
    dealt = parsed.select("day", "guid", has_text("url").alias("viewed")).repartition("day", "guid")
    visitors = dealt.dropDuplicates(["day", "guid"]).select("day", "viewed", F.lit(True).alias("first"))
    seen = dealt.select("day", "viewed", F.lit(False).alias("first")).unionByName(visitors)

    def add_up(batch: DataFrame, _: int) -> DataFrame:
        views, first = F.count_if(~F.col("first") & F.col("viewed")), F.count_if("first")
        return batch.groupBy("day").agg(views.alias("pv"), first.alias("uv"))

    return per_batch(seen, add_up, output, checkpoint, **trigger)


def read_daily_traffic(spark: SparkSession, output: str) -> DataFrame:
    """Days with page views, ``(day, pv, uv)``, over all batches written so far."""
    added = spark.read.schema("day string, pv long, uv long").parquet(output)
    return added.groupBy("day").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv")).where("pv > 0")
