"""Archives written and read back, with pages made up for the test."""

import hashlib
import os

import zstandard

from crashcast.llm import web_archive as wa
from crashcast.sources.workspace import new_folder


def test_round_trip_index_and_seek(spark, monkeypatch):
    long = "<p>é" * 100
    rows = [(i, f"http://x.example/{i}", f"page {i} " * (i % 50), "c") for i in range(300)]
    rows += [(1005, "u\r\nv", long, "c"), (1002, None, long, "c"), (1009, "", long, "c"), (1010, "u", None, "c"), (1011, "u", "", "c"),
             (1012, "u", "same", "c"), (1013, "u", "same", None), (1014, "u", "\r\n\r\nWARC/1.1" * 20_000, "c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    folder = new_folder(spark, "archive-test")
    monkeypatch.setattr(wa, "FRAME_BYTES", 5000)
    wa.write_archive(pages, folder)
    first = {}
    for i, _, html, _ in sorted(rows):
        first.setdefault(html, i)
    expected = []
    for i, _, html, _ in rows:
        payload = (html or "").encode()
        refers = first[html] if len(payload) >= 100 and first[html] != i else None
        expected.append((str(i), "revisit" if refers else "response", refers and str(refers), len(payload), hashlib.sha256(payload).hexdigest()))
    got = wa.archived_payloads(spark, folder).collect()
    assert sorted(map(str, expected)) == sorted(str((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)) for r in got)
    index = wa.archive_index(spark, folder).checkpoint()
    assert index.count() == len(rows) and index.where("frame > 0 and offset > 0").count() > 0
    opened = []
    with open(os.path.join(folder, "bundles", index.where("page_id = '77'").first().bundle).removeprefix("file:"), "rb") as file:
        content = file.read()
    monkeypatch.setattr(wa, "read_frame", lambda *a, of=wa.read_frame: opened.append(a) or of(*a))
    assert any(i == "77" for i, _, _ in wa.record_places(content)) and not opened
    record, = wa.fetch(spark, folder, index.where("page_id = '77'")).collect()
    assert bytes(record.payload).decode() == rows[77][2] and record.url == rows[77][1]
    path = os.path.join(folder, "bundles", index.first().bundle).removeprefix("file:")
    with open(path, "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert whole.startswith(b"WARC/1.1\r\n") and os.path.getsize(path) > 0


def test_pages_without_an_id(spark):
    long = "<p>x" * 50
    rows = [(None, "u", long), (7, "u", long), (None, "v", "short"), (None, "w", long + "y"), (None, "w", long + "y"), (9, "u", long)]
    folder = new_folder(spark, "archive-test")
    wa.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in wa.archived_payloads(spark, folder).collect()]
    assert sorted(got, key=str) == sorted([(None, "revisit", "7", 200), ("7", "response", None, 200), (None, "response", None, 5),
                                           (None, "response", None, 201), (None, "response", None, 201), ("9", "revisit", "7", 200)], key=str)


def test_empty_table(spark):
    folder = new_folder(spark, "archive-test")
    wa.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert wa.archived_payloads(spark, folder).count() == 0
