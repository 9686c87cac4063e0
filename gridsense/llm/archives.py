"""Web archives packaged as ZIP files: written by Spark tasks, and read by ranges without extraction.

A package holds its WARC file (one gzip member per record) and an index of the records, both stored
uncompressed.  A reader therefore finds them in the ZIP directory and fetches single records by their
byte ranges, from any store that Arrow's file systems reach (local or mounted folders, HDFS, object stores).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.llm.texts import read_table
from gridsense.session import new_workspace
from gridsense.sources.storage import full_uri

# A task begins a new package beyond this many bytes of records.
PACKAGE_BYTES = 64 << 20

# Bytes that are fetched at once, and the span of a package whose records go to one task.
FETCH_BYTES = 4 << 20
SPAN_BYTES = 32 << 20

RECORDS, INDEX = "archive/records.warc.gz", "indexes/index.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "package string, uri string, start long, length long"
RECORD_SCHEMA = ("record_id string, record_type string, uri string, payload_bytes long, payload_digest string, "
                 "refers_to string, payload binary")


# ZIP directory

def _wide_fields(extra: bytes, values: list[int]) -> list[int]:
    """Replaces the values that do not fit 32 bits by those of the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if value == 0xFFFFFFFF else value for value in values]
        at += 4 + size
    return values


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """(start, size) in the file of every member that a ZIP package stores uncompressed."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record, and a comment of at most 65,535 bytes
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        wide_at, = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", file.read_at(56, wide_at), 40)
    directory, at, members = file.read_at(length, start), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8", "replace")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        full, packed, header = _wide_fields(extra, [full, packed, header])
        if method == 0:
            # The member's own header may have an extra field of another length.
            skipped = sum(struct.unpack("<HH", file.read_at(4, header + 26)))
            members[name] = (header + 30 + skipped, packed)
        at += 46 + name_size + extra_size + comment_size
    return members


# WARC records

def warc_record(kind: str, record_id: str, uri: str, date: str, payload: bytes, digest: str,
                refers_to: str | None) -> bytes:
    """One record; a revisit keeps the length of its payload, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Target-URI": uri,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
              "Content-Length": len(block)}
    if kind == "revisit":
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_record(record: bytes) -> tuple:
    """The columns of RECORD_SCHEMA.  The digest of a stored payload is computed from it."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    return (warc["warc-record-id"].strip("<>"), warc["warc-type"], warc.get("warc-target-uri"),
            int(_fields(http)["content-length"]) if revisit else len(payload),
            warc["warc-payload-digest"].removeprefix("sha1:") if revisit else base32_sha1(payload),
            warc["warc-refers-to"].strip("<>") if revisit else None, None if revisit else payload)


def _record_id(page_id: str | None) -> str:
    return f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{quote(page_id, safe='')}"


class _Package:
    """A ZIP package being written: records first, then their index."""

    def __init__(self, folder: str):
        # A repeated task writes under another name, so it never touches what is already listed.
        self.uri, self.size, self.index = f"{folder}/{uuid.uuid4().hex}.wacz", 0, []
        store, path = fs.FileSystem.from_uri(self.uri)
        store.create_dir(path.rpartition("/")[0])
        self._stream = store.open_output_stream(path)
        self._zip = zipfile.ZipFile(self._stream, "w")
        self._member = self._zip.open(RECORDS, "w", force_zip64=True)

    def add(self, record: bytes, uri: str, stamp: str, digest: str) -> None:
        packed = gzip.compress(record, mtime=0)
        place = {"url": uri, "digest": f"sha1:{digest}", "filename": RECORDS.rpartition("/")[2],
                 "offset": str(self.size), "length": str(len(packed))}
        self.index.append(f"{uri} {stamp} {json.dumps(place)}\n")
        self._member.write(packed)
        self.size += len(packed)

    def close(self) -> tuple[str, int, int]:
        self._member.close()
        self._zip.writestr(INDEX, "".join(sorted(self.index)))
        self._zip.close()
        self._stream.close()
        return self.uri, len(self.index), self.size


def repeated_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, sha1, first_id) of each page whose payload also belongs to a page of smaller id."""
    seen = (pages.select("page_id", F.sha1("payload").alias("sha1"), F.length("payload").alias("size"))
            .where(F.col("size") >= least_bytes))
    firsts = (seen.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    return seen.join(firsts, "sha1").where("page_id <> first_id").select("page_id", "sha1", "first_id").distinct()


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Writes a record per row into packages under ``folder`` and returns the written ones (package, records, bytes).

    Of pages with equal payloads of at least ``least_bytes``, that of the smallest id is stored; the
    others refer to it.  A null page is empty, and a null address is replaced by the record's own.  Rows
    without an id, and rows that repeat the smallest id, are stored like first ones.  Only packages of
    finished tasks are listed; an empty table gives none.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    # Written first, so that Spark knows its size and leaves the pages where they are if it is small.
    repeats_path, listed_path = new_workspace(spark, "repeated-pages"), new_workspace(spark, "packages")
    repeated_pages(rows, least_bytes).write.parquet(repeats_path)
    repeats = spark.read.parquet(repeats_path)
    marked = (rows.withColumn("sha1", F.sha1("payload")).join(repeats, ["page_id", "sha1"], "left")
              .select(F.col("page_id").cast("string"), "url", "payload", F.col("first_id").cast("string")))
    target = full_uri(spark, folder)
    now = datetime.now(timezone.utc)
    date, stamp = now.strftime("%Y-%m-%dT%H:%M:%SZ"), now.strftime("%Y%m%d%H%M%S")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package, done = None, []
        for batch in batches:
            for page_id, url, payload, first_id in batch.itertuples(index=False):
                package = package or _Package(target)
                record_id, digest = _record_id(page_id), base32_sha1(payload)
                uri = quote(url, safe=":/?#[]@!$&'()*+,;=%") if url else record_id
                refers_to = _record_id(first_id) if first_id is not None else None
                package.add(warc_record("revisit" if refers_to else "response", record_id, uri, date, payload,
                                        digest, refers_to), uri, stamp, digest)
                if package.size >= PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pd.DataFrame(done, columns=["package", "records", "bytes"])

    marked.mapInPandas(write, "package string, records long, bytes long").write.parquet(listed_path)
    return spark.read.parquet(listed_path)


def list_records(packages: DataFrame) -> DataFrame:
    """The place of every record, by the indexes inside the packages (column ``package``: their addresses)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for package in batch["package"]:
                store, path = fs.FileSystem.from_uri(package)
                with store.open_input_file(path) as file:
                    members = stored_members(file)
                    for name in members:
                        if name.startswith("indexes/") and name.endswith((".cdxj", ".cdx")):
                            yield from places(package, members, file.get_stream(*members[name]))

    def places(package: str, members: dict, stream: pa.NativeFile) -> Iterator[pd.DataFrame]:
        rows = []
        for line in io.BufferedReader(stream):
            place = json.loads(line[line.index(b"{"):])
            start, _ = members[f"archive/{place['filename']}"]
            rows.append((package, place["url"], start + int(place["offset"]), int(place["length"])))
            if len(rows) == 100_000:
                yield pd.DataFrame(rows, columns=["package", "uri", "start", "length"])
                rows = []
        yield pd.DataFrame(rows, columns=["package", "uri", "start", "length"])

    return packages.select("package").mapInPandas(read, INDEX_SCHEMA)


def read_records(places: DataFrame, payloads: bool = True) -> DataFrame:
    """Reads the records at the places of ``list_records``, or of any part of them; one row per record.

    ``payloads=False`` leaves the payloads out once their length and digest are known.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package, file = None, None
        for batch in batches:
            rows, held, fetched, fetched_at = [], 0, b"", 0
            starts, ends = batch["start"].to_numpy(), (batch["start"] + batch["length"]).to_numpy()
            for row, (name, start, end) in enumerate(zip(batch["package"], starts, ends)):
                if name != package:
                    if file:
                        file.close()
                    store, path = fs.FileSystem.from_uri(name)
                    package, file, fetched = name, store.open_input_file(path), b""
                if not fetched_at <= start <= end <= fetched_at + len(fetched):
                    # Neighbouring records come in one request.
                    last = row
                    while (last + 1 < len(batch) and starts[last + 1] == ends[last]
                           and ends[last + 1] - start <= FETCH_BYTES and batch["package"].iat[last + 1] == name):
                        last += 1
                    fetched, fetched_at = file.read_at(int(ends[last] - start), int(start)), start
                record = parse_record(gzip.decompress(fetched[start - fetched_at:end - fetched_at]))
                rows.append(record if payloads else (*record[:-1], None))
                held += len(record[-1] or b"") if payloads else 0
                if held > FETCH_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    # A large package is read by many tasks, each of them in the order of the file.
    # The number of tasks is set, because places are small and Spark would merge them into few.
    span = F.floor(F.col("start") / SPAN_BYTES)
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (places.repartition(tasks, "package", span).sortWithinPartitions("package", "start")
            .mapInPandas(read, RECORD_SCHEMA))


def _page_id(column: str) -> Column:
    return F.url_decode(F.regexp_extract(column, "^urn:page:(.*)$", 1)).try_cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages and reads the archives back: each page's record, payload length and digest."""
    packages = write_packages(read_table(spark, tables_dir, "pages"), new_workspace(spark, "web-archive"))
    return read_records(list_records(packages), payloads=False).select(
        _page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_id("refers_to").alias("refers_to"))
