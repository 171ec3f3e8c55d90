"""Web archives (WARC 1.1) compressed with Zstandard: writing, and reading record by record.

A file begins with a skippable frame that holds the dictionary; each record after it
is one frame compressed with that dictionary. Spark's own text writer and binary
reader move the files, so they can lie in any store that Spark reaches, and the files
of lost executors are written again. An empty skippable frame, which decoders pass
over, serves the text writer as its line separator.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 16 << 10
TRAINING_BYTES = 1 << 20
FEED_BYTES = 64 << 10
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "archive string, record_no int, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def dictionary_frame(samples: list[bytes]) -> tuple[bytes | None, zstandard.ZstdCompressionDict | None]:
    """A dictionary trained on the samples and the frame that carries it; none if they are too few to train on."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None, None
    content = trained.as_bytes()
    return struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content, trained


def record_bytes(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One response record, or a revisit of another record with the same payload, which is then left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode("ascii")
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri or "about:blank", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": SAME_PAYLOAD if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("ascii") + block + b"\r\n\r\n"


def write_archives(captures: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record per row of captures (page_id, url, html) to archives in a new folder.

    Of the rows with equal payloads of at least least_bytes bytes, the one with the
    smallest page_id is written whole and the others as revisits of it. A null html is
    an empty payload. Other columns are ignored.
    """
    rows = captures.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    payloads = rows.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1("html").alias("digest"))
    firsts = payloads.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = payloads.join(firsts, "digest").where("page_id > first_id").select(F.col("page_id").alias("revisit_id"), "first_id").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            ready = []
            if compressor is None:
                samples, size = [], 0
                for html in batch.column("html"):
                    samples.append(html.as_py().encode("utf-8")[: TRAINING_BYTES // 16])
                    size += len(samples[-1])
                    if size > TRAINING_BYTES:
                        break
                frame, trained = dictionary_frame(samples)
                ready += [frame] if frame else []
                compressor = zstandard.ZstdCompressor(dict_data=trained) if trained else zstandard.ZstdCompressor()
            for page, url, html, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first_id"))):
                refers_to = f"urn:page:{first}" if first.is_valid else None
                record = record_bytes(f"urn:page:{page}", url.as_py(), date, html.as_py().encode("utf-8"), refers_to)
                ready.append(compressor.compress(record))
            yield pa.RecordBatch.from_arrays([pa.array(ready, pa.binary())], names=["frame"])

    marked = rows.join(revisits, rows["page_id"] == revisits["revisit_id"], "left").drop("revisit_id")
    text = marked.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    text.write.option("lineSep", SEPARATOR).text(folder)


def _frames(data: bytes) -> Iterator[bytes]:
    """The content of each compressed frame of an archive, one at a time."""
    dictionary, at = None, 0
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
        if 0x184D2A50 <= magic <= 0x184D2A5F:
            if at == 0 and magic == DICTIONARY_MAGIC:
                content = data[8 : 8 + size]
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        decoder = (zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()).decompressobj()
        parts = []
        while not decoder.eof and at < len(data):
            parts.append(decoder.decompress(data[at : at + FEED_BYTES]))
            at += min(FEED_BYTES, len(data) - at)
        at -= len(decoder.unused_data)
        if not decoder.eof:
            raise zstandard.ZstdError("the last frame is cut off")
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed_record(record: bytes) -> dict:
    """A record's fields; problem says which header or length is wrong, and is null for a valid record."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    length = headers.get("content-length", "")
    found = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    missing = [name for name in REQUIRED if not headers.get(name)]
    if not head.startswith(b"WARC/1.") or not gap:
        return found | {"problem": "not a WARC record"}
    if missing:
        return found | {"problem": f"missing {', '.join(missing)}"}
    if not (length.isascii() and length.isdigit()) or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return found | {"problem": "the content length is wrong"}
    block = rest[:-4]
    if not headers.get("content-type", "").startswith("application/http"):
        return found | {"payload": block, "payload_bytes": len(block)}
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = _headers(http).get("content-length", "")
    size = int(stated) if stated.isascii() and stated.isdigit() else len(payload)
    if found["record_type"] == "revisit":
        return found | {"payload_bytes": size}
    found |= {"payload": payload, "payload_bytes": len(payload)}
    if size != len(payload):
        return found | {"problem": "the payload length is wrong"}
    if found["payload_digest"] and found["payload_digest"] != payload_digest(payload):
        return found | {"problem": "the payload digest is wrong"}
    return found


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of all archives in a folder, with the columns of RECORDS.

    payload_bytes and payload_digest are those of the full payload, also for revisits,
    whose payload is null. Without payloads that column is null for all. A record with
    wrong headers or lengths keeps its row with a problem, and so does the rest of an
    archive from a frame on that cannot be decoded. A task holds one archive in memory
    and one record decoded.
    """
    schema = spark.createDataFrame([], RECORDS).schema

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = schema.fieldNames()
        kinds = dict(zip(names, [pa.string(), pa.int32(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.string()]))

        def packed(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds[n]) for n in names], names=names)

        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size, number = [], 0, 0
                frames = _frames(content.as_py())
                while True:
                    try:
                        record = next(frames, None)
                    except zstandard.ZstdError as e:
                        rows.append({"archive": path.as_py(), "record_no": number, "problem": f"not decoded: {e}"})
                        break
                    if record is None:
                        break
                    found = parsed_record(record)
                    if not payloads:
                        found.pop("payload", None)
                    rows.append(found | {"archive": path.as_py(), "record_no": number})
                    number, size = number + 1, size + len(record)
                    if size > 8 << 20:
                        yield packed(rows)
                        rows, size = [], 0
                yield packed(rows)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(records, schema)


def capture_index(records: DataFrame) -> DataFrame:
    """Per record of a page its page_id, payload size and digest, type and, for a revisit, the page it refers to."""

    def page(record_id: str):
        return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )
