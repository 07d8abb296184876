"""WARC archives as a Spark data source: `spark.read.format("warc")` and `frame.write.format("warc")`.

Reading plans partitions of whole files. Headers are parsed first; predicates on
them are tested there, and the payload of a record that fails them, or that the
query has no column for, is skipped without being read into memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Columns that come from a record's own headers, with the header's name.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "written_at": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
#: Small files are read together up to this size; larger ones on their own.
PARTITION_BYTES = 128 << 20
#: A writing task starts a new file beyond this size.
FILE_BYTES = 1 << 30
#: Payloads that are handed to Spark at once.
BATCH_BYTES = 8 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Tests of a header's value that can replace Spark's own.
TESTS: dict[type, Callable] = {
    ds.EqualTo: lambda value, f: value == f.value,
    ds.In: lambda value, f: value in f.value,
    ds.StringStartsWith: lambda value, f: value.startswith(f.value),
    ds.StringEndsWith: lambda value, f: value.endswith(f.value),
    ds.StringContains: lambda value, f: f.value in value,
    ds.IsNotNull: lambda value, f: True,
}


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it that a path or address stands for."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@dataclass
class FileGroup(ds.InputPartition):
    """Archives that one task reads, one after the other."""

    paths: tuple[str, ...]


def _read_head(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The next block of header lines up to an empty one, names in lower case; None at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    head: dict[str, str] = {}
    name = ""
    while (line := stream.readline().rstrip(b"\r\n")):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t":
            head[name] = f"{head.get(name, '')} {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            head[name] = value.strip()
    return head


def _plain(name: str, value: str | None) -> str | None:
    """A header's value as its column has it: ids without brackets, SHA-1 digests as bare hexadecimal digits."""
    if value is None:
        return None
    if name in ("record_id", "refers_to"):
        return value.removeprefix("<").removesuffix(">")
    if name == "payload_digest" and value.lower().startswith("sha1:"):
        digits = value[5:]
        return base64.b32decode(digits.upper()).hex() if len(digits) == 32 else digits.lower()
    return value


class WarcReader(ds.DataSourceReader):
    """Reads the wanted columns of records that pass the pushed predicates."""

    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.schema = schema
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for f in filters:
            if type(f) in TESTS and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[FileGroup]:
        store, root = open_store(self.path)
        info = store.get_file_info(root)
        found = [info] if info.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        files = [f for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))]
        groups: list[list[str]] = [[]]
        room = PARTITION_BYTES
        for f in sorted(files, key=lambda f: f.path):
            if any(part[:1] in "_." for part in f.path.removeprefix(root).strip("/").split("/")):
                continue
            if f.size > room and groups[-1]:
                groups.append([])
                room = PARTITION_BYTES
            groups[-1].append(f.path)
            room -= f.size
        return [FileGroup(tuple(g)) for g in groups]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(self.path)
        target = to_arrow_schema(self.schema)
        rows: list[dict] = []
        held = 0
        for path in partition.paths:
            with store.open_input_file(path) as source:
                buffered = io.BufferedReader(source, 1 << 16)
                stream = gzip.GzipFile(fileobj=buffered) if path.endswith(".gz") else buffered
                for row in self._records(stream):
                    rows.append(row)
                    held += 200 + len(row.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, target)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, target)

    def _passes(self, row: dict) -> bool:
        return all((value := row[f.attribute[0]]) is not None and TESTS[type(f)](value, f) for f in self.filters)

    def _records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        wanted = set(self.schema.names)
        while (head := _read_head(stream)) is not None:
            left = int(head["content-length"])
            row = {name: _plain(name, head.get(header.lower())) for name, header in HEADERS.items()}
            if self._passes(row):
                if wanted & {"payload", "payload_bytes"}:
                    stored = head.get("content-type", "").startswith("application/http")
                    start = stream.tell()
                    # A revisit has the headers of the response it stands for, but no payload.
                    inner = (_read_head(stream) if stored and left else None) or {}
                    left -= stream.tell() - start
                    row["payload_bytes"] = int(inner.get("content-length", left)) if row["record_type"] == "revisit" else left
                    if "payload" in wanted and row["record_type"] != "revisit":
                        row["payload"] = stream.read(left)
                        left = 0
                yield row
            stream.seek(left, io.SEEK_CUR)


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    """Names of the files that a task finished."""

    names: tuple[str, ...]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes a record per row. Files appear under the target once all tasks are done.

    Each attempt of a task writes files of its own, and only those of attempts that
    count are moved into place, so a lost executor leaves no record twice.
    """

    def __init__(self, path: str, gzipped: bool):
        self.path = path
        self.suffix = ".warc.gz" if gzipped else ".warc"
        self.staging = f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, root = open_store(self.path)
        store.create_dir(f"{root}/{self.staging}", recursive=True)
        names: list[str] = []
        sink = None
        for batch in iterator:
            for row in batch.to_pylist():
                if sink is None or sink.tell() > FILE_BYTES:
                    if sink is not None:
                        sink.close()
                    names.append(f"part-{uuid.uuid4().hex}{self.suffix}")
                    sink = store.open_output_stream(f"{root}/{self.staging}/{names[-1]}", compression=None)
                    self._put(sink, {"record_type": "warcinfo", "record_id": f"urn:uuid:{uuid.uuid4()}"}, b"format: WARC File Format 1.1\r\n")
                self._put(sink, row, row.get("payload") or b"")
        if sink is not None:
            sink.close()
        return WrittenFiles(tuple(names))

    def _put(self, sink: pa.NativeFile, row: dict, payload: bytes) -> None:
        head = [f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{_one_line(row['record_id'])}>"]
        head.append(f"WARC-Date: {row.get('written_at') or datetime.now(UTC).strftime('%Y-%m-%dT%H:%M:%SZ')}")
        if row["record_type"] == "warcinfo":
            head.append("Content-Type: application/warc-fields")
            block = payload
        else:
            if row.get("target_uri") is not None:
                head.append(f"WARC-Target-URI: {_one_line(row['target_uri'])}")
            head.append("WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode())
            head.append("Content-Type: application/http; msgtype=response")
            block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            if row["record_type"] == "revisit":
                head += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: <{_one_line(row['refers_to'])}>"]
            else:
                block += payload
        record = "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
        sink.write(gzip.compress(record, 6) if self.suffix.endswith(".gz") else record)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        for name in (name for m in messages if m for name in m.names):
            store.move(f"{root}/{self.staging}/{name}", f"{root}/{name}")
        self.abort(messages)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        store, root = open_store(self.path)
        if store.get_file_info(f"{root}/{self.staging}").type != fs.FileType.NotFound:
            store.delete_dir(f"{root}/{self.staging}")


def _one_line(value: str) -> str:
    """A header value without line breaks, which become percent codes."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


class WarcSource(ds.DataSource):
    """Archives under a path. Reads `SCHEMA` or any of its columns; `compression` may be `gzip` when writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode('append')")
        return WarcWriter(self.options["path"], self.options.get("compression") == "gzip")


def register_warc(spark: SparkSession) -> None:
    """Make the format `warc` known to a session, with predicates pushed to its headers."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """WARC records of pages: one per row, the page's html as payload (null: empty).

    Of equal payloads of at least `min_revisit_bytes`, the page with the largest
    page_id is stored and the others refer to it. Only digests are compared, and
    pages are joined by their ids, so a page that many urls share makes no large
    task. A page without an id is always stored, under the id `urn:page:none`; rows
    that repeat a page_id are treated alike.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("n")).where(F.col("n") >= min_revisit_bytes)
    stored = digests.groupBy("digest", "n").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1")
    revisits = digests.join(stored, ["digest", "n"]).where("page_id < stored_id").select("page_id", "stored_id")
    known = revisits.groupBy("page_id").agg(F.max("stored_id").alias("stored_id"))
    revisit = F.col("stored_id").isNotNull()
    return pages.select("page_id", "url", "html").join(known, "page_id", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisit, F.concat(F.lit("urn:page:"), "stored_id")).alias("refers_to"),
        payload.alias("payload"),
    )


def archive_pages(pages: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write pages to WARC archives under `path`, see `page_records`. An empty table writes no file.

    Records are compressed one by one, unless `compression` is `none`: readers then
    jump over payloads that they don't need, where they must unpack compressed ones.
    """
    register_warc(pages.sparkSession)
    page_records(pages).write.format("warc").option("compression", compression).mode("append").save(path)


def read_archive(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Records of the archives under `path`. Name the columns needed: without `payload`, payloads are skipped."""
    register_warc(spark)
    reader = spark.read.format("warc")
    if columns:
        kinds = dict(field.rsplit(" ", 1) for field in SCHEMA.split(", "))
        reader = reader.schema(", ".join(f"{c} {kinds[c]}" for c in columns))
    return reader.load(path)
