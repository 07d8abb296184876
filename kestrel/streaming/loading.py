"""Load raw tracker lines into a typed table as their files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.text import has_text_or_false, to_moment
from kestrel.operators.weblog import tab_fields
from kestrel.streaming.jobs import _trigger

#: Columns of the loaded table with their type and zero-based field; src_file and day come on top.
FIELDS = {
    "record_id": ("bigint", 0),
    "tracked_at": ("timestamp_ntz", 17),
    "url": ("string", 1),
    "referer": ("string", 2),
    "keyword": ("string", 3),
    "visitor": ("string", 5),
    "session": ("string", 10),
    "order_code": ("string", 16),
    "user_id": ("bigint", 18),
    "province_id": ("int", 23),
    "city_id": ("int", 24),
}


def _typed(name: str) -> Column:
    kind, place = FIELDS[name]
    text = F.get("_f", place)
    if kind == "timestamp_ntz":
        text = to_moment(text)
    elif kind != "string":
        text = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(kind))
    return text.alias(name)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line ``(src_file, line)`` with its typed fields, and ``reason`` if it can't be loaded.

    The reason is ``blank``, ``short`` (20 fields or fewer) or ``time`` (not a real date
    and time). Numbers are null unless written in digits only and in range. A carriage
    return at the end of a line is not part of its last field.
    """
    fields = tab_fields(F.regexp_replace("line", r"\r\z", ""))
    typed = lines.select("src_file", "line", fields.alias("_f")).select("src_file", "line", F.size("_f").alias("_n"), *map(_typed, FIELDS))
    reason = F.when(~has_text_or_false("line"), "blank").when(F.col("_n") <= 20, "short").when(F.col("tracked_at").isNull(), "time")
    return typed.withColumns({"day": F.col("tracked_at").cast("date"), "reason": reason}).drop("_n")


def load_track_log(lines: DataFrame, table: str, rejected: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append arriving lines to the folder ``table``, stored by day, and bad lines to ``rejected``, stored by reason.

    The checkpoint remembers which files were read. Each batch has partitions of its own
    below the days it brings lines for, and a batch that is repeated after a failure
    replaces them, so no line is loaded twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = typed_lines(batch).withColumn("batch_id", F.lit(batch_id)).persist()
        good, bad = typed.where("reason is null").drop("reason", "line"), typed.where("reason is not null").select("src_file", "line", "reason", "batch_id")
        for rows, path, part in ((good, table, "day"), (bad, rejected, "reason")):
            # One task per day would be slow for a day with most of the lines; sizes decide instead.
            writer = rows.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(part, "batch_id").parquet(path)
        typed.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger.get("available_now", True), trigger.get("interval")).start()


def read_track_log(spark: SparkSession, table: str) -> DataFrame:
    """The loaded table; filters on ``day`` read only the folders of those days."""
    columns = {"src_file": "string"} | {name: kind for name, (kind, _) in FIELDS.items()} | {"day": "date", "batch_id": "bigint"}
    names = ["src_file", "record_id", "tracked_at", "day", *[n for n in FIELDS if n not in ("record_id", "tracked_at")]]
    return spark.read.schema(", ".join(f"{n} {t}" for n, t in columns.items())).parquet(table).select(*names)
