"""Streaming sources: text files as they arrive, message queues, sockets.

The file source remembers every file it has read in its checkpoint, so a
restarted query never reads a file twice, and it also reads the files already
present when it first starts. Files are taken oldest first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _path_part(root: str) -> str:
    path = root
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
            break
    if "://" in path:
        path = "/" + path.split("://", 1)[1].split("/", 1)[1]
    return path.rstrip("/")


def relative_file(root: str, file_path: Column) -> Column:
    """The path of a file relative to ``root``, from the file's full URI."""
    part = _path_part(root) + "/"
    return F.substring(file_path, F.instr(file_path, part) + F.lit(len(part)), F.lit(1 << 30))


#: Tasks that look up the files of a batch. Spark's own limit is 10,000, in effect a task for each file.
LISTING_TASKS = 64
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_files(
    spark: SparkSession,
    root: str,
    files_per_trigger: int | None = 1,
    line_col: str = "line",
    file_col: str = "src_file",
) -> DataFrame:
    """Lines of the text files under ``root`` (all sub-folders), with the file they came from.

    Lines are split on ``\\n`` only, so a carriage return stays part of its line.

    A running stream looks up its files by the settings of the session, so the session's
    limit of tasks for that is lowered to :data:`LISTING_TASKS`, and stays so.
    """
    spark.conf.set(LISTING_CONF, min(LISTING_TASKS, int(spark.conf.get(LISTING_CONF))))
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    lines = reader.load(root)
    return lines.select(
        relative_file(root, F.col("_metadata.file_path")).alias(file_col), F.col("value").alias(line_col)
    )


def stream_queue(
    spark: SparkSession, frames: list[DataFrame], directory: str, tag: str = "frame", files: int = 1
) -> DataFrame:
    """Replay a list of tables as a stream, in list order, each row tagged with its table's position.

    Each table is written as ``files`` Parquet files under ``directory`` (one
    folder per table, modification times in list order), and every trigger takes
    that many files: one table. A table needs at least as many rows as files.
    """
    import os

    from pyspark.sql import functions as F

    from kestrel.session import join_path, local_path

    for i, frame in enumerate(frames):
        target = join_path(directory, f"{tag}={i:06d}")
        frame.repartition(files).write.mode("overwrite").parquet(target)
        where = local_path(target)
        if where is not None:
            for name in os.listdir(where):
                os.utime(os.path.join(where, name), (1_700_000_000 + i, 1_700_000_000 + i))
    schema = frames[0].schema
    stream = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", files)
        .parquet(directory)
    )
    position = F.regexp_extract(F.col("_metadata.file_path"), rf"/{tag}=([0-9]+)/", 1).cast("int")
    return stream.select(*[F.col(c) for c in schema.names], position.alias(tag))


def decode_messages(messages: DataFrame, payload: str = "value", out: str = "line") -> DataFrame:
    """Message-queue records to text lines: the payload as UTF-8, key and headers dropped."""
    return messages.select(F.col(payload).cast("string").alias(out))


def stream_kafka(
    spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """A topic as ``(partition, offset, line)``; offsets are committed with the query checkpoint.

    Needs the Kafka connector on the classpath.
    """
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return records.select("partition", "offset", F.col("value").cast("string").alias("line"))


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP server (for demonstrations; it is not fault tolerant)."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
        .withColumnRenamed("value", "line")
    )
