"""The track log loaded as it arrives, also after a run that broke off. Lines are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

from kestrel.streaming import loading, sources
from tests.test_streaming import Files


def _line(time="2026-03-01 10:00:00", record="7", city="12", fields=25):
    line = [""] * 25
    line[0], line[1], line[5], line[17], line[18], line[24] = record, " /é ", "g", time, "99999999999999999999", city
    return "\t".join(line[:fields])


def test_loading_resumes_and_repeats_without_copies(spark, scratch_dir):
    files = Files(os.path.join(scratch_dir, "in"))
    table, rejected, checkpoint = (os.path.join(scratch_dir, name) for name in ("table", "rejected", "ck"))

    def load():
        loading.load_track_log(sources.stream_files(spark, files.root), table, rejected, checkpoint).awaitTermination()

    files.add("track/a.txt", [_line(), _line(), _line(fields=21), "", "\t\t", _line(fields=20), _line("2026-02-30 10:00:00")])
    load()
    files.add("track/b.txt", [_line("2026-03-02 00:00:01", "+7", "12\r"), _line("2026-03-02 00:00:01", "x", "3000000000")])
    load()
    # As if the last run had broken off after writing, before its batch was noted as done.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    load()
    got = sorted((r.src_file, r.day, r.record_id, r.city_id) for r in loading.read_track_log(spark, table).collect() if r.city_id)
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert got == [("track/a.txt", first, 7, 12), ("track/a.txt", first, 7, 12), ("track/b.txt", second, None, 12)]
    rows = loading.read_track_log(spark, table).collect()
    assert len(rows) == 5 and {(r.url, r.visitor, r.user_id, r.keyword) for r in rows} == {(" /é ", "g", None, "")}
    reasons = sorted((r.reason, r.line) for r in spark.read.parquet(rejected).collect())
    assert reasons == [("blank", ""), ("blank", "\t\t"), ("short", _line(fields=20)), ("time", _line("2026-02-30 10:00:00"))]
