"""WARC archives written and read as a stream of chunks.

A record's payload never has to fit in memory as a whole: the writer cuts it
into segments (WARC's own ``continuation`` records), and the reader returns a
table of (record, chunk number) rows, each with the length and SHA-1 digest of
the payload up to there.  The row with ``last`` set carries the digest of the
whole payload.

Spark's text source moves the bytes: the line separator is WARC's record
separator, CR LF CR LF, which also ends a header block.  Files are compressed
with gzip, so a file is read by one task, from its first record to its last.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.textscan import slices
from lakeloom.session import new_run_folder
from lakeloom.tables import read_table

SEPARATOR = b"\r\n\r\n"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + SEPARATOR
CHUNK_BYTES = 1 << 20
CHUNKS = ("record_id string, url string, record_type string, refers_to string, chunk_no int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")
CHUNK_TYPES = pa.schema([
    ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("chunk_no", pa.int32()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("last", pa.bool_())])


def _header(fields: dict[str, object]) -> bytes:
    """A header block without its closing separator; fields that are None are left out."""
    lines = [f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode()


def _records(record_id, url, payload, refers_to, digest: str, date: str, chunk_bytes: int) -> Iterator[bytes]:
    """Header, block, header, block ... of one payload."""
    own = f"<urn:record:{'' if record_id is None else record_id}>"
    digest = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    named = {"WARC-Record-ID": own, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": digest,
             "Payload-Length": len(payload)}
    if refers_to is not None:
        yield _header({"WARC-Type": "revisit", **named, "WARC-Refers-To": f"<urn:record:{refers_to}>",
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Content-Length": 0})
        yield b""
        return
    parts = max(1, -(-len(payload) // chunk_bytes))
    for k in range(parts):
        block = bytes(payload[k * chunk_bytes:(k + 1) * chunk_bytes])
        if k == 0:
            block = HTTP_HEADER + block
            fields = {"WARC-Type": "response", **named, "Content-Type": "application/http; msgtype=response",
                      "WARC-Segment-Number": 1 if parts > 1 else None}
        else:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{k + 1}>", "WARC-Date": date,
                      "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": k + 1,
                      "WARC-Segment-Total-Length": len(HTTP_HEADER) + len(payload) if k == parts - 1 else None}
        yield _header({**fields, "Content-Length": len(block)})
        yield block


def write_warc(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
               payload_col: str = "html", least_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one record per row into a new folder of gzip files.

    Of rows with equal payloads of at least ``least_revisit_bytes``, that with
    the smallest id is a ``response`` and the others are ``revisit`` records
    that name it.  A null payload counts as empty.  A row without an id is a
    response of its own; rows that share the smallest id are all responses.  Only digests are
    compared across rows, so any number of copies is found with one row per task and digest.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    digests = rows.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    firsts = (digests.where(F.col("size") >= least_revisit_bytes).groupBy("digest")
              .agg(F.min("id").alias("refers_to"), F.max("id").alias("largest")).where("refers_to < largest"))
    revisits = (digests.where(F.col("size") >= least_revisit_bytes).join(firsts, "digest")
                .where("id > refers_to").select("id", "digest", "refers_to").distinct())
    marked = (rows.withColumn("digest", F.sha1("payload")).join(revisits, ["id", "digest"], "left")
              .select(F.col("id").cast("string"), F.col("url").cast("string"), "payload", F.col("refers_to").cast("string"), "digest"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("value", pa.string())])
        for batch in batches:
            ids, urls, _, targets, sums = batch.columns
            for part in slices(batch.column(2)):
                pieces, held = [], 0
                view = memoryview(part.data)
                for i in range(len(part.offsets) - 1):
                    row = part.first + i
                    for piece in _records(ids[row].as_py(), urls[row].as_py(), view[part.offsets[i]:part.offsets[i + 1]],
                                          targets[row].as_py(), sums[row].as_py(), date, chunk_bytes):
                        pieces.append(piece)
                        held += len(piece)
                        if held > 4 * chunk_bytes:
                            yield pa.record_batch([pa.array(pieces, pa.binary()).view(pa.string())], schema)
                            pieces, held = [], 0
                yield pa.record_batch([pa.array(pieces, pa.binary()).view(pa.string())], schema)

    marked.mapInArrow(archive, "value string").write.option("lineSep", SEPARATOR.decode()).option("compression", "gzip").text(path)


class _Stream:
    """Bytes of consecutive records, given piece by piece."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held = pieces, bytearray()

    def _more(self) -> bool:
        piece = next(self.pieces, None)
        if piece is not None:
            self.held += piece
            self.held += SEPARATOR
        return piece is not None

    def header(self) -> dict[str, str] | None:
        """The next header block, or None after the last record."""
        seen = 0
        while (end := self.held.find(SEPARATOR, seen)) < 0:
            seen = max(0, len(self.held) - 3)
            if not self._more():
                return None
        lines = self.held[:end].decode().split("\r\n")
        del self.held[:end + 4]
        return dict(x.split(": ", 1) for x in lines[1:])

    def block(self, length: int) -> bytes:
        while len(self.held) < length + 4:
            if not self._more():
                raise ValueError("an archive ends within a record")
        data = bytes(self.held[:length])
        del self.held[:length + 4]
        return data


def _base32(sha: hashlib._Hash) -> str:
    return base64.b32encode(sha.digest()).decode()


def _chunks(stream: _Stream) -> Iterator[dict]:
    record, sha, size = {}, hashlib.sha1(), 0
    bare = lambda urn: urn.removeprefix("<urn:record:").removesuffix(">") or None
    while (head := stream.header()) is not None:
        data = stream.block(int(head["Content-Length"]))
        if head["WARC-Type"] != "continuation":
            record = {"record_id": bare(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
                      "refers_to": bare(head.get("WARC-Refers-To", "")), "whole": int(head["Payload-Length"]),
                      "stated": head["WARC-Payload-Digest"].removeprefix("sha1:")}
            sha, size, number = hashlib.sha1(), 0, 0
            if record["record_type"] == "revisit":
                yield record | {"chunk_no": 0, "data": b"", "payload_bytes": record["whole"], "payload_digest": record["stated"], "last": True}
                continue
            data = data.split(SEPARATOR, 1)[1]
        sha.update(data)
        size += len(data)
        last = size == record["whole"]
        if last and _base32(sha) != record["stated"]:
            raise ValueError(f"record {record['record_id']} does not have the digest in its header")
        yield record | {"chunk_no": number, "data": data, "payload_bytes": size, "payload_digest": _base32(sha), "last": last}
        number += 1


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The chunks of every record in a folder that ``write_warc`` made, in the columns of ``CHUNKS``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the end of
    the chunk.  A revisit has one chunk without data, and length and digest of the
    payload that it repeats.  A payload that doesn't match its header's digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (x or b"" for batch in batches for x in batch.column(0).view(pa.binary()).to_pylist())
        rows, held = [], 0
        for row in _chunks(_Stream(pieces)):
            rows.append({k: row[k] for k in CHUNK_TYPES.names})
            held += len(row["data"])
            if held > 4 * CHUNK_BYTES or len(rows) == 5000:
                yield pa.RecordBatch.from_pylist(rows, CHUNK_TYPES)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, CHUNK_TYPES)

    return spark.read.option("lineSep", SEPARATOR.decode()).text(path).mapInArrow(read, CHUNKS)


def warc_records_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all of ``pages`` and read back each record's type, payload length and digest."""
    path = new_run_folder(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    return (read_warc(spark, path).where("last")
            .select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.col("refers_to").cast("long").alias("refers_to"), (F.col("chunk_no") + 1).alias("n_chunks")))
