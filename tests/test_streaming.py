"""Stream jobs on small hand-made files, with restarts from the checkpoint."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.errors import StreamingQueryException

from kestrel.streaming import jobs, sources


def _line(url: str, guid: str = "g", day: str = "2026-03-01", record: str = "1") -> str:
    fields = [""] * 21
    fields[0], fields[1], fields[5], fields[17] = record, url, guid, f"{day} 10:00:00"
    return "\t".join(fields)


class Files:
    """A folder of track files with increasing modification times."""

    def __init__(self, root: str):
        self.root = root
        self.count = 0

    def add(self, name: str, lines: list[str]) -> None:
        path = os.path.join(self.root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(x + "\n" for x in lines))
        self.count += 1
        os.utime(path, (1_700_000_000 + self.count, 1_700_000_000 + self.count))


@pytest.fixture()
def files(scratch_dir):
    return Files(os.path.join(scratch_dir, "in"))


def _run(query):
    query.awaitTermination()


def test_stream_reads_lines_exactly(spark, files, scratch_dir):
    files.add("track/2026-03-01/00/log-000.txt", ["a\tb", "", "tail\r"])
    files.add("track/2026-03-01/01/log-000.txt", ["x"])
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _run(jobs.archive_lines(sources.stream_files(spark, files.root), out, ck))
    files.add("track/2026-03-01/02/log-000.txt", ["y"])
    _run(jobs.archive_lines(sources.stream_files(spark, files.root), out, ck))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [
        ("track/2026-03-01/00/log-000.txt", ""),
        ("track/2026-03-01/00/log-000.txt", "a\tb"),
        ("track/2026-03-01/00/log-000.txt", "tail\r"),
        ("track/2026-03-01/01/log-000.txt", "x"),
        ("track/2026-03-01/02/log-000.txt", "y"),
    ]


def test_running_counts_survive_restart(spark, files, scratch_dir):
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    files.add("f1.txt", [_line(w) for w in "a b a".split()])
    files.add("f2.txt", [_line(w) for w in "a c".split()])
    _run(jobs.running_url_counts(sources.stream_files(spark, files.root), out, ck))
    snapshots = {
        r.batch_id: None for r in spark.read.parquet(out).select("batch_id").distinct().collect()
    }
    assert sorted(snapshots) == [0, 1]
    first = {r.url: r.total for r in spark.read.parquet(os.path.join(out, "batch_id=0")).collect()}
    assert first == {"a": 2, "b": 1}
    second = {r.url: r.total for r in jobs.running_totals(spark, out, "url", "total").collect()}
    assert second == {"a": 3, "b": 1, "c": 1}
    files.add("f3.txt", [_line("b")])
    _run(jobs.running_url_counts(sources.stream_files(spark, files.root), out, ck))
    third = {r.url: r.total for r in jobs.running_totals(spark, out, "url", "total").collect()}
    assert third == {"a": 3, "b": 2, "c": 1}


def test_blocklist_and_dropped_total_across_restart(spark, files, scratch_dir):
    out, dropped, ck = (os.path.join(scratch_dir, x) for x in ("out", "dropped", "ck"))
    files.add("f1.txt", [_line("/p", g) for g in "a a d b".split()])
    blocked = ["a", "b", "c"]
    _run(jobs.blocked_visitor_counts(sources.stream_files(spark, files.root), blocked, out, dropped, ck))
    assert [(r.guid, r.n) for r in jobs.read_batches(spark, out).collect()] == [("d", 1)]
    assert jobs.dropped_total(spark, dropped) == 3
    files.add("f2.txt", [_line("/p", g) for g in "c e".split()])
    _run(jobs.blocked_visitor_counts(sources.stream_files(spark, files.root), blocked, out, dropped, ck))
    assert jobs.dropped_total(spark, dropped) == 4
    got = sorted((r.src_file, r.guid, r.n) for r in jobs.read_batches(spark, out).collect())
    assert got == [("f1.txt", "d", 1), ("f2.txt", "e", 1)]


@pytest.mark.parametrize("form", ["table", "long_list"])
def test_blocklist_as_table_or_over_the_broadcast_limit(spark, files, scratch_dir, form):
    out, dropped, ck = (os.path.join(scratch_dir, x) for x in ("out", "dropped", "ck"))
    files.add("f1.txt", [_line("/p", g) for g in "a a d b".split()] + ["short line"])
    ids = ["a", "b", "c", "b"]
    if form == "table":
        blocked, limit = spark.createDataFrame([(g,) for g in ids], "guid string"), jobs.BROADCAST_BLOCK_LIMIT
    else:
        blocked, limit = ids, 2
    _run(jobs.blocked_visitor_counts(sources.stream_files(spark, files.root), blocked, out, dropped, ck, limit))
    assert [(r.guid, r.n) for r in jobs.read_batches(spark, out).collect()] == [("d", 1)]
    assert jobs.dropped_total(spark, dropped) == 3


def test_block_table_broadcasts_only_within_the_limit(spark):
    def hinted(table):
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            table.explain("extended")
        return "broadcast" in text.getvalue().lower()

    assert hinted(jobs._block_table(spark, ["a", "b", "a"], 2))
    assert not hinted(jobs._block_table(spark, ["a", "b", "c"], 2))
    assert not hinted(jobs._block_table(spark, spark.createDataFrame([("a",)], "guid string"), 2))


def test_recoverable_counts_once_per_file_and_refuse_fresh_start(spark, files, scratch_dir):
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    files.add("f1.txt", [_line("/a"), _line("/a"), _line(" ")])
    _run(jobs.recoverable_url_counts(sources.stream_files(spark, files.root), out, ck))
    files.add("f2.txt", [_line("/b")])
    _run(jobs.recoverable_url_counts(sources.stream_files(spark, files.root), out, ck))
    _run(jobs.recoverable_url_counts(sources.stream_files(spark, files.root), out, ck))
    got = sorted((r.batch_id, r.src_file, r.url, r.n) for r in jobs.read_batches(spark, out).collect())
    assert got == [(0, "f1.txt", "/a", 2), (1, "f2.txt", "/b", 1)]
    with pytest.raises(FileExistsError):
        jobs.recoverable_url_counts(sources.stream_files(spark, files.root), out, os.path.join(scratch_dir, "new"))


def test_daily_traffic_stream_takes_late_lines(spark, files, scratch_dir):
    from kestrel.operators import weblog

    out, ck = (os.path.join(scratch_dir, x) for x in ("daily", "ck"))
    parts = [
        [_line(" ", "g9", "2026-03-04")],
        [_line("/a", "g1", "2026-03-01"), _line(" ", "g2", "2026-03-01"), _line("/b", "", "2026-03-01")],
        [_line("/c", "g3", "2026-03-01"), _line("/a", "g1", "2026-03-01"), _line("/a", "g1", "2026-03-02"), _line("", "g4", "2026-03-03")],
    ]
    expected = [[], [("2026-03-01", 2, 3)], [("2026-03-01", 4, 4), ("2026-03-02", 1, 1)]]
    for i, part in enumerate(parts):
        # Each part is taken up by a query that resumes from the checkpoint; the first has no page view.
        files.add(f"f{i}.txt", part)
        _run(jobs.daily_traffic_stream(sources.stream_files(spark, files.root), out, ck))
        assert sorted(tuple(r) for r in jobs.read_daily_traffic(spark, out).collect()) == expected[i]
    batch = spark.createDataFrame([(x,) for part in parts for x in part], "line string")
    assert sorted(tuple(r) for r in weblog.daily_traffic(weblog.parse_track_log(batch)).collect()) == expected[-1]


def test_daily_traffic_stream_reads_each_line_once(spark, files, scratch_dir):
    out, ck = (os.path.join(scratch_dir, x) for x in ("daily", "ck"))
    files.add("f1.txt", [_line("/a", "g1"), _line("/a", "g1"), _line(" ", "g2"), "short", ""])
    files.add("f2.txt", [_line("/b", "g1"), _line("/b", "g3")])
    query = jobs.daily_traffic_stream(sources.stream_files(spark, files.root), out, ck)
    _run(query)
    assert sum(p.numInputRows for p in query.recentProgress) == 7
    assert [tuple(r) for r in jobs.read_daily_traffic(spark, out).collect()] == [("2026-03-01", 4, 3)]


def test_sql_error_fails_the_query(spark, files, scratch_dir):
    files.add("f1.txt", [_line("/a")])
    query = jobs.sql_per_batch(
        sources.stream_files(spark, files.root), "track_batch", "SELECT no_such_column FROM track_batch",
        os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"),
    )
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()


def test_key_mod_counts(spark, files, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    lines = [_line("/a", record=r) for r in ["12", "-7", "+30", "x1", "123456789012345678901234567890123456789041"]]
    files.add("f1.txt", lines)
    _run(jobs.key_mod_counts(sources.stream_files(spark, files.root), out, os.path.join(scratch_dir, "ck")))
    got = sorted((r.key, r.n) for r in jobs.read_batches(spark, out).collect())
    assert got == [(0, 1), (1, 1), (2, 1), (3, 1)]


def test_file_word_counts_restart_per_file(spark, files, scratch_dir):
    files.add("r1.txt", ["a b a", "c  "])
    files.add("r2.txt", ["a c"])
    out = os.path.join(scratch_dir, "out")
    _run(jobs.file_word_counts(sources.stream_files(spark, files.root, 2), out, os.path.join(scratch_dir, "ck")))
    got = sorted((r.src_file, r.word, r["count"]) for r in jobs.read_batches(spark, out).collect())
    assert got == [("r1.txt", "", 2), ("r1.txt", "a", 2), ("r1.txt", "b", 1), ("r1.txt", "c", 1),
                   ("r2.txt", "a", 1), ("r2.txt", "c", 1)]


def test_files_of_a_batch_are_looked_up_in_few_tasks(spark, files, scratch_dir):
    for i in range(70):
        files.add(f"f{i:02d}.txt", [f"line {i}"])
    out = os.path.join(scratch_dir, "out")
    _run(jobs.archive_lines(sources.stream_files(spark, files.root, 70), out, os.path.join(scratch_dir, "ck")))
    assert int(spark.conf.get(sources.LISTING_CONF)) <= sources.LISTING_TASKS
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == sorted(f"line {i}" for i in range(70))
