"""Web-log reports over the raw ``track_log`` table and the ``page_views`` table.

Each function takes a session and the folder holding the tables, and returns a
lazy DataFrame. ``run_daily_traffic`` is the command-line style job that writes
its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import relational, weblog
from kestrel.sources.tables import read_table


def track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tracker lines."""
    return read_table(spark, data_dir, "track_log").select("line")


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PV and UV, one row per day with page views."""
    return weblog.daily_traffic(weblog.parse_track_log(track_lines(spark, data_dir)))


def daily_traffic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PV and UV as ``(day, metric, value)`` rows."""
    return weblog.traffic_metrics(weblog.parse_track_log(track_lines(spark, data_dir)))


def daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per day."""
    return weblog.daily_page_views(weblog.parse_track_log(track_lines(spark, data_dir), keep=("url",)))


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per day."""
    return weblog.daily_unique_visitors(
        weblog.parse_track_log(track_lines(spark, data_dir), keep=("guid",))
    )


def top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` urls with most page views, ranked."""
    return weblog.top_pages(weblog.parse_track_log(track_lines(spark, data_dir), keep=("url",)), k)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact unique visitors per hour of the track log."""
    log = weblog.parse_track_log(track_lines(spark, data_dir), keep=("url", "guid", "track_time"))
    return weblog.hourly_traffic(log)


def top_referers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The referring pages that bring the most page views."""
    log = weblog.parse_track_log(track_lines(spark, data_dir), keep=("url", "referer"))
    return weblog.top_referers(log, k)


def track_log_as_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tracker lines read with the seven-field page-view layout."""
    return weblog.lines_as_page_views(track_lines(spark, data_dir))


def user_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and active days per registered user, with names."""
    log = weblog.parse_track_log(track_lines(spark, data_dir), keep=("url", "end_user_id"))
    users = read_table(spark, data_dir, "site_users")
    return weblog.user_traffic_profile(log, users)


def page_view_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of page-view records."""
    return relational.row_count(read_table(spark, data_dir, "page_views"))


def top_sessions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Sessions with most page-view rows, through SQL over a registered view."""
    views = read_table(spark, data_dir, "page_views")
    return relational.run_sql(
        spark,
        f"""
        SELECT session_id, count(*) AS total
        FROM page_views
        GROUP BY session_id
        ORDER BY total DESC, session_id ASC NULLS LAST
        LIMIT {int(k)}
        """,
        page_views=views,
    )


def run_top_sessions(spark: SparkSession, input_path: str, k: int = 10, output_path: str | None = None) -> DataFrame:
    """Job entry point: top sessions of a Parquet page-view table, queried through a view."""
    views = spark.read.parquet(input_path)
    result = relational.run_sql(
        spark,
        f"""
        SELECT session_id, count(*) AS total
        FROM page_views
        GROUP BY session_id
        ORDER BY total DESC, session_id ASC NULLS LAST
        LIMIT {int(k)}
        """,
        page_views=views,
    )
    if output_path:
        result.write.mode("overwrite").parquet(output_path)
    return result


def run_daily_traffic(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job entry point: raw track-log lines (text or a Parquet ``line`` column) to a
    Parquet ``(day, pv, uv)`` table."""
    if input_path.endswith(".parquet"):
        lines = spark.read.parquet(input_path).select("line")
    else:
        lines = spark.read.text(input_path).withColumnRenamed("value", "line")
    result = weblog.daily_traffic(weblog.parse_track_log(lines))
    result.write.mode("overwrite").parquet(output_path)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m kestrel.plans.weblog <input> <output>``."""
    import sys

    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        raise SystemExit("usage: python -m kestrel.plans.weblog <track-log input> <output folder>")
    spark = SparkSession.builder.appName("daily-traffic").getOrCreate()
    run_daily_traffic(spark, args[0], args[1])


if __name__ == "__main__":
    main()

