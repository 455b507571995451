"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends in two
frames that readers skip: the places of its records (frame and offset within the frame) and a
seek table with the sizes of all frames.  An archive's folder holds the ``bundles``
and an ``index`` table of all records' places, so that one record can be read without
decompressing the rest.
"""

import datetime
import itertools
import json
import struct
import uuid

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 8 << 20
REVISIT_FROM_BYTES = 100
BUNDLES_READ_BY_NAME = 1000
SKIPPABLE = 0x184D2A5E
SEEKABLE_END = b"\xb1\xea\x92\x8f"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id string, record_type string, url string, refers_to string, digest string, payload binary"


def warc_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record; a revisit holds the response's head only.  A page without an id gets a random record name."""
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _skipped(data: bytes) -> bytes:
    return struct.pack("<II", SKIPPABLE, len(data)) + data


def bundle(frames: list[tuple[bytes, int]], places: list[tuple[str | None, int, int]]) -> bytes:
    """Compressed frames (with their full sizes), the records' places (id, frame, offset) and the seek table."""
    listed = _skipped(zstandard.ZstdCompressor(level=3).compress(json.dumps(places).encode()))
    frames = frames + [(listed, 0)]
    table = b"".join(struct.pack("<II", len(data), size) for data, size in frames)
    table += struct.pack("<IB", len(frames), 0) + SEEKABLE_END
    return b"".join(data for data, _ in frames) + _skipped(table)


def frame_places(content: bytes) -> list[tuple[int, int, int]]:
    """Offset, length and full size of each frame, from the seek table at the bundle's end."""
    count, _, end = struct.unpack("<IB4s", content[-9:])
    if end != SEEKABLE_END:
        raise ValueError("the bundle has no seek table")
    places, at = [], 0
    for length, size in struct.iter_unpack("<II", content[-9 - 8 * count:-9]):
        places.append((at, length, size))
        at += length
    return places


def record_places(content: bytes) -> list[tuple[str | None, int, int]]:
    """Id, frame and offset within the frame of every record, without decompressing any record."""
    at, length, _ = frame_places(content)[-1]
    return [tuple(place) for place in json.loads(zstandard.ZstdDecompressor().decompress(content[at + 8:at + length]))]


def read_frame(content: bytes, place: tuple[int, int, int]) -> bytes:
    at, length, size = place
    return zstandard.ZstdDecompressor().decompress(content[at:at + length], max_output_size=size)


def parse_record(frame: bytes, at: int) -> dict:
    """The record that starts at an offset of a frame."""
    body = frame.index(b"\r\n\r\n", at) + 4
    head = dict(line.split(": ", 1) for line in frame[at:body - 4].decode().split("\r\n")[1:])
    end = body + int(head["Content-Length"])

    def page(key: str) -> str | None:
        return head[key][len("<urn:page:"):-1] if head.get(key, "").startswith("<urn:page:") else None

    return {"page_id": page("WARC-Record-ID"), "record_type": head["WARC-Type"], "url": head.get("WARC-Target-URI"),
            "refers_to": page("WARC-Refers-To"), "digest": head["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": frame[frame.index(b"\r\n\r\n", body) + 4:end] if head["WARC-Type"] == "response" else None}


def _bundles(date: str):
    """Rows to bundles, without their last four bytes: these end every line of the written files."""
    def pack(batches):
        frames, places, packed, records, size = [], [], 0, [], 0
        compressor = zstandard.ZstdCompressor(level=3)

        def close_frame():
            nonlocal packed, records, size
            if records:
                frames.append((compressor.compress(b"".join(records)), size))
                packed += len(frames[-1][0])
                records, size = [], 0

        def close_bundle():
            nonlocal frames, places, packed
            row = pa.RecordBatch.from_arrays([pa.array([bundle(frames, places)[:-4]], pa.binary())], ["content"])
            frames, places, packed = [], [], 0
            return row

        for batch in batches:
            for columns in zip(*(batch[c] for c in ("id", "url", "payload", "digest", "refers_to"))):
                records.append(warc_record(*(c.as_py() for c in columns), date))
                places.append((columns[0].as_py(), len(frames), size))
                size += len(records[-1])
                if size >= FRAME_BYTES:
                    close_frame()
                if packed >= BUNDLE_BYTES:
                    yield close_bundle()
        close_frame()
        if frames:
            yield close_bundle()

    return pack


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  date: str | None = None) -> None:
    """Write a record for every page to a new folder: its bundles and their index.

    Of pages with equal payloads of at least ``REVISIT_FROM_BYTES`` bytes, the one with the
    smallest id is a response and the others revisit it.  Rows that repeat that id are
    responses too.  Pages without an id are archived without one: they revisit
    another page, but none revisits them.  A null payload is empty.  Spark's own writer commits the
    files, one bundle each, so that lost executors leave no half-written ones.
    """
    date = date or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(f"`{payload_col}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.octet_length("payload") >= REVISIT_FROM_BYTES).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))
    rows = rows.join(first, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", "digest",
        F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).cast("string").alias("refers_to"))
    (rows.mapInArrow(_bundles(date), "content binary").select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", SEEKABLE_END.decode("latin-1")).text(f"{folder}/bundles"))
    _places(_files(pages.sparkSession, folder)).write.parquet(f"{folder}/index")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/bundles")
            .select(F.element_at(F.split("path", "/"), -1).alias("bundle"), "content"))


_ARROW_RECORD = pa.schema([(c, pa.binary() if c == "payload" else pa.string())
                           for c in ("page_id", "record_type", "url", "refers_to", "digest", "payload")])


def _places(files: DataFrame) -> DataFrame:
    """Bundle, frame number and offset within the frame of every record."""
    def read(batches):
        for batch in batches:
            for name, content in zip(batch["bundle"], batch["content"]):
                ids, frames, offsets = zip(*record_places(content.as_py()))
                yield pa.RecordBatch.from_pydict({"page_id": pa.array(ids, pa.string()), "bundle": pa.array([name.as_py()] * len(ids), pa.string()),
                                                  "frame": pa.array(frames, pa.int64()), "offset": pa.array(offsets, pa.int64())})

    return files.mapInArrow(read, "page_id string, bundle string, frame long, offset long")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, each read at its place in the bundle; revisits have no payload."""
    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                content = content.as_py()
                frames = frame_places(content)
                for k, places in itertools.groupby(record_places(content), key=lambda place: place[1]):
                    data = read_frame(content, frames[k])
                    yield pa.RecordBatch.from_pylist([parse_record(data, at) for _, _, at in places], schema=_ARROW_RECORD)

    return _files(spark, folder).select("content").mapInArrow(read, RECORD)


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored index: ``page_id``, ``bundle``, ``frame`` and ``offset`` of every record."""
    return spark.read.parquet(f"{folder}/index")


def fetch(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The records at the places in ``wanted`` (rows of the index), decompressing only their frames.

    If they lie in at most ``BUNDLES_READ_BY_NAME`` bundles, no other is opened.
    """
    def read(batches):
        for batch in batches:
            for content, frame, offset in zip(batch["content"], batch["frame"], batch["offset"]):
                content = content.as_py()
                data = read_frame(content, frame_places(content)[frame.as_py()])
                yield pa.RecordBatch.from_pylist([parse_record(data, offset.as_py())], schema=_ARROW_RECORD)

    files = _files(spark, folder)
    names = [r["bundle"] for r in wanted.select("bundle").distinct().limit(BUNDLES_READ_BY_NAME + 1).collect()]
    if 0 < len(names) <= BUNDLES_READ_BY_NAME:
        files = (spark.read.format("binaryFile").load([f"{folder}/bundles/{name}" for name in names])
                 .select(F.element_at(F.split("path", "/"), -1).alias("bundle"), "content"))
    return wanted.join(files, "bundle").select("content", "frame", "offset").mapInArrow(read, RECORD)


def archived_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of the full payload of every archived page, measured on what was read back.

    Revisits take both from the response that they refer to.
    """
    records = read_archive(spark, folder).select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")).checkpoint()
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    target = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    return responses.unionByName(revisits.join(target, "refers_to"))
