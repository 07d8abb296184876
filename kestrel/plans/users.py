"""User-table jobs: profile scans, the update merge, wide-column cells and number sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import keyed, relational
from kestrel.sources.tables import read_table

USER_FIELDS = ("fname", "lname")

# Cells read into typed user columns: column -> (family, qualifier, type).
USER_CELL_COLUMNS = {
    "fname": ("info", "fname", "string"),
    "lname": ("info", "lname", "string"),
    "color": ("info", "color", "string"),
    "visits": ("stats", "visits", "bigint"),
    "orders": ("stats", "orders", "bigint"),
}


def site_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table."""
    return read_table(spark, data_dir, "site_users")


def user_profile_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """User records narrowed to four columns; only those are read from the files."""
    return site_users(spark, data_dir).select("user_id", "fname", "favorite_color", "favorite_numbers")


def user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table with the update feed applied by ``user_id``."""
    users = site_users(spark, data_dir).select(
        "user_id", "fname", "lname", "favorite_color", "favorite_numbers", "created_at"
    )
    updates = read_table(spark, data_dir, "user_updates")
    return keyed.upsert_rows(users, updates, "user_id", ["updated_at", "update_id"], list(USER_FIELDS))


def run_user_upsert(spark: SparkSession, users_path: str, updates_path: str, output_path: str) -> None:
    """Job entry point: merge a feed of name updates into a Parquet user table.

    Applying the same feed to the merged table again gives the same table,
    because the winning update of each user is fixed by the feed alone.
    """
    users = spark.read.parquet(users_path)
    updates = spark.read.parquet(updates_path)
    merged = keyed.upsert_rows(users, updates, "user_id", ["updated_at", "update_id"], list(USER_FIELDS))
    merged.write.mode("overwrite").parquet(output_path)


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every cell."""
    return keyed.latest_versions(read_table(spark, data_dir, "cells"))


def run_latest_cells(spark: SparkSession, cells_path: str, output_path: str, buckets: int = 64) -> None:
    """Job entry point: write the newest cells as a table bucketed and sorted by row key."""
    newest = keyed.latest_versions(spark.read.parquet(cells_path))
    newest.repartition(buckets, "row_key").sortWithinPartitions(*keyed.CELL_KEY).write.mode(
        "overwrite"
    ).parquet(output_path)


def name_puts(updates: DataFrame) -> DataFrame:
    """The cells that name updates put, one per name that is not null, with their ``update_id``.

    Versions are whole milliseconds since 1970 of the stored wall-clock time.
    """
    digits = F.ltrim(F.col("user_id").cast("string"), F.lit("-"))
    padded = F.when(F.length(digits) < 14, F.lpad(digits, 14, "0")).otherwise(digits)
    since = F.col("updated_at").cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
    names = [F.struct(F.lit(name).alias("qualifier"), F.col(name).alias("value")) for name in USER_FIELDS]
    return updates.select(
        F.concat(F.lit("user:"), F.when(F.col("user_id") < 0, "-").otherwise(""), padded).alias("row_key"),
        F.lit("info").alias("family"),
        F.floor(since.cast("interval second").cast("decimal(18,6)") * 1000).cast("bigint").alias("version"),
        "update_id",
        F.inline(F.array(*names)),
    ).where(F.col("value").isNotNull())


def cell_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest cells after the users' name changes are put into the cell store."""
    puts = name_puts(read_table(spark, data_dir, "user_updates"))
    return keyed.put_cells(read_table(spark, data_dir, "cells"), puts, "update_id")


def run_cell_puts(spark: SparkSession, cells_path: str, updates_path: str, output_path: str) -> None:
    """Job entry point: put name changes into a cell table and write its newest cells.

    Putting the same changes into the result again alters nothing.
    """
    puts = name_puts(spark.read.parquet(updates_path))
    keyed.put_cells(spark.read.parquet(cells_path), puts, "update_id").write.parquet(output_path)


def distinct_favorite_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number that is on some user's list of favourites, once."""
    numbers = relational.distinct_values(site_users(spark, data_dir), ["favorite_numbers"])
    return numbers.select(F.col("favorite_numbers").alias("number")).where("number IS NOT NULL")


def user_cells_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per user row key from the newest cells."""
    newest = keyed.latest_versions(read_table(spark, data_dir, "cells"))
    flat = keyed.pivot_cells(newest, USER_CELL_COLUMNS)
    user_id = F.regexp_extract("row_key", r"^user:([0-9]+)$", 1)
    return flat.select(
        "row_key",
        F.when(user_id != "", user_id.try_cast("bigint")).alias("user_id"),
        "fname",
        "lname",
        "color",
        "visits",
        "orders",
    )


def sort_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every favourite number of every user with its 1-based position in ascending order."""
    numbers = site_users(spark, data_dir).select(F.explode("favorite_numbers").alias("number"))
    return relational.sort_with_positions(numbers, "number")
