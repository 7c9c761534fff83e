"""Web archives: WARC records compressed one by one with a shared dictionary.

Every archive file starts with a skippable Zstandard frame that holds the
dictionary, built from records of that file; each record follows as a frame of
its own. Spark's text writer puts the frames into files, so a lost task is
written again and any store that Spark reaches will do. The separator between
rows is an empty skippable frame, which readers of Zstandard pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import struct
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.small import if_small
from marketframe.llm.words import short_batches, slices
from marketframe.session import reuse

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"  # magic 0x184D2A50 and length 0
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20  # payload bytes of each file that its dictionary is built from
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit leaves the payload out but keeps its length and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_uri(page_id)}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + urllib.parse.quote(url, safe="%!#$&'()*+,/:;=?@[]~|{}^`\"<>\\"))
    if revisit:
        head += [f"WARC-Refers-To: {_uri(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too few records to train on: their own bytes serve as the dictionary
        return b"".join(records)[-DICTIONARY_BYTES:]


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0) -> None:
    """Write one archive file per partition of ``pages`` to the new folder ``path``.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest id is stored as a response and the others as revisits of
    it; shorter payloads are always stored. Null payloads are empty, null urls
    are left out, and of rows that repeat the largest id all are responses.
    """
    short_batches(pages.sparkSession)
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digest = F.sha1("payload")
    repeated = (rows.where(F.octet_length("payload") >= revisit_bytes).groupBy(digest.alias("digest"))
                .agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "response"))
    repeated = if_small(reuse(pages.sparkSession, repeated))
    rows = rows.withColumn("digest", digest).join(repeated, "digest", "left").select(
        "id", "url", "payload", "response", (~F.col("id").eqNullSafe(F.col("response")) & F.col("response").isNotNull()).alias("revisit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (record(r["id"], r["url"], r["payload"], r["response"], r["revisit"], date)
                for batch in slices(batches, "payload") for r in batch.to_pylist())
        sample, size = [], 0
        for one in made:
            sample.append(one)
            size += len(one)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        dictionary = _dictionary(sample)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for one in itertools.chain(sample, made):
            frames.append(compressor.compress(one))
            if len(frames) >= 200:
                yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
                frames = []
        yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

    (rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME).text(path))


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the blank one, the first of them under ``""``; empty at the end."""
    out = {"": stream.readline().decode().strip()}
    for line in iter(stream.readline, b"\r\n"):
        if not line:
            return {}
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def _page(uri: str | None) -> int | None:
    digits = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_records(archive: bytes) -> Iterator[dict]:
    """Parse an archive file, checking payloads against their digests."""
    if len(archive) < 8:
        return
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary frame")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:8 + size]))
    stream = io.BufferedReader(reader.stream_reader(memoryview(archive)[8 + size:], read_across_frames=True), 1 << 20)
    while head := _fields(stream):
        block = io.BytesIO(stream.read(int(head["content-length"])))
        stream.read(4)
        http, payload = _fields(block), block.read()
        digest, revisit = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"] == "revisit"
        if not revisit and payload_digest(payload) != digest:
            raise ValueError(f"payload and digest of {head['warc-record-id']} differ")
        yield {"page_id": _page(head["warc-record-id"]), "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
               "refers_to": _page(head.get("warc-refers-to")), "payload_bytes": int(http["content-length"]),
               "payload_digest": digest, "payload": None if revisit else payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files in ``path``, one row each; revisits carry no payload."""
    schema = spark.createDataFrame([], READ_SCHEMA).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for archive in batch.column("content"):
                records = read_records(archive.as_py())
                while some := list(itertools.islice(records, 200)):
                    yield pa.RecordBatch.from_pylist(some, arrow)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)
