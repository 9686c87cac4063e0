"""Web archives: every page comes back from its package, and any ZIP writer's directory can be read."""

import io
import zipfile

import pyarrow as pa
import pytest

from gridsense.llm import archives
from gridsense.session import new_workspace

SCHEMA = "page_id long, url string, html string, sha1 int, payload string"

# Made-up pages: nulls, empty and long ones, copies, repeated rows, and addresses with odd characters.
PAGES = [(5, "https://a.example/x y\r\nX: 1", "<p>one</p>"), (3, None, "<p>one</p>"), (3, None, "<p>one</p>"),
         (9, "https://b.example/", None), (8, "https://b.example/", ""), (7, "ü", "é\r\n\r\nWARC/1.1\r\n" * 3000),
         (None, "https://c.example/", "<p>one</p>"), (None, None, "alone"), (-4, "", "alone")]


def records(spark, pages, **options):
    table = spark.createDataFrame([(*page, 1, "x") for page in pages], SCHEMA)
    packages = archives.write_packages(table, new_workspace(spark, "archive-test"), **options)
    return archives.read_records(archives.list_records(packages)).collect()


def test_pages_come_back(spark):
    found = records(spark, PAGES)
    assert len(found) == len(PAGES)
    html = {page_id: (text or "").encode() for page_id, _, text in PAGES if page_id is not None}
    kinds = {}
    for row in found:
        page_id = int(row["record_id"].removeprefix("urn:page:")) if row["record_id"].startswith("urn:page:") else None
        if page_id is not None:
            assert (row["payload_bytes"], row["payload_digest"]) == (len(html[page_id]), archives.base32_sha1(html[page_id]))
            assert row["payload"] == (html[page_id] if row["record_type"] == "response" else None)
            kinds[page_id] = (row["record_type"], row["refers_to"])
        else:
            assert row["record_type"] == "response"
    assert kinds == {3: ("response", None), 5: ("revisit", "urn:page:3"), 8: ("response", None),
                     9: ("revisit", "urn:page:8"), 7: ("response", None), -4: ("response", None)}


def test_small_payloads_are_stored_each_time(spark):
    kinds = {row["record_id"]: row["record_type"] for row in records(spark, PAGES, least_bytes=1)}
    assert kinds["urn:page:9"] == "response" and kinds["urn:page:5"] == "revisit"


def test_no_pages_make_no_packages(spark):
    assert records(spark, []) == []


def test_packages_split_and_their_ranges_are_read(spark, monkeypatch):
    pages = [(i, f"https://a.example/{i}", f"{i} " * 500) for i in range(300)]
    monkeypatch.setattr(archives, "PACKAGE_BYTES", 2000)
    monkeypatch.setattr(archives, "FETCH_BYTES", 500)
    monkeypatch.setattr(archives, "SPAN_BYTES", 700)
    assert {row["record_id"]: row["payload"].decode() for row in records(spark, pages)} == {
        f"urn:page:{i}": text for i, _, text in pages}


@pytest.mark.parametrize("wide", [False, True])
def test_directory_finds_stored_members(wide, monkeypatch):
    if wide:
        # The standard writer turns to ZIP64 fields beyond these limits.
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO(b"")
    with zipfile.ZipFile(data, "w") as package:
        package.comment = b"made for a test"
        package.writestr("archive/a.warc.gz", b"a" * 100)
        package.writestr("packed.txt", b"b" * 100, compress_type=zipfile.ZIP_DEFLATED)
        package.writestr("indexes/ü.cdxj", b"c" * 50)
    file = pa.PythonFile(io.BytesIO(data.getvalue()), mode="r")
    members = archives.stored_members(file)
    assert {name: file.read_at(size, start) for name, (start, size) in members.items()} == {
        "archive/a.warc.gz": b"a" * 100, "indexes/ü.cdxj": b"c" * 50}


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="ZIP"):
        archives.stored_members(pa.PythonFile(io.BytesIO(b"plain text"), mode="r"))


def test_query_columns(spark, tmp_path):
    spark.createDataFrame(PAGES[:5], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = archives.archived_pages(spark, str(tmp_path))
    assert rows.dtypes == [("page_id", "bigint"), ("payload_bytes", "bigint"), ("payload_digest", "string"),
                           ("record_type", "string"), ("refers_to", "bigint")]
    assert sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in rows.collect() if r["refers_to"]) == [
        (5, "revisit", 3), (9, "revisit", 8)]
