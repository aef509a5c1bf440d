"""Writes and reads WARC archives.

Responses are written with chunked transfer framing. One that is longer than a
segment is split into a first record and continuations, which readers put
together again: grouped by the first record's id, ordered by segment number,
and checked against the total length. Of equal payloads one is stored; the
others are revisit records that refer to it.

Archives are written and read by Spark, in any file system that it reaches.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION, _LINE = b"WARC/1.1", b"\r\n"
#: Bytes of a record's block at most, of a chunk, and records of an archive file: a file has 128 MB at most.
SEGMENT, CHUNK, FILE_RECORDS = 32_768, 8_192, 4_096
#: Payloads with fewer bytes are always stored.
LEAST_SHARED = 1_000


def chunked(payload: bytes) -> bytes:
    """A payload with chunked transfer framing."""
    parts = [payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body with chunked transfer framing. Raises ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(_LINE, at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2
        if not size:
            return b"".join(parts)
        if body[at + size : at + size + 2] != _LINE:
            raise ValueError("a chunk isn't as long as it says")
        parts.append(body[at : at + size])
        at += size + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the two line ends that follow it."""
    named = {**fields, "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items() if v is not None)
    return b"%b\r\n%b\r\n%b" % (_VERSION, head.encode(), block)


def records(record_id: str, uri: str | None, payload: bytes, digest: str, original: str | None, date: str) -> Iterator[bytes]:
    """The WARC records of one page: a response in one or more segments, or a revisit."""
    about = {"Content-Type": "application/http;msgtype=response", "WARC-Target-URI": uri and quote(uri, safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha1:{digest}"}
    if original is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields = {"WARC-Type": "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, **about, "WARC-Refers-To": f"<{original}>", "WARC-Profile": profile}
        yield _record(fields, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    starts = range(0, len(block), SEGMENT)
    for number, start in enumerate(starts, 1):
        first, last = number == 1, number == len(starts)
        fields = {
            "WARC-Type": "response" if first else "continuation",
            "WARC-Record-ID": f"<{record_id}>" if first else f"<{record_id}:{number}>",
            "WARC-Date": date,
            **(about if first else {}),
            "WARC-Segment-Number": number if len(starts) > 1 else None,
            "WARC-Segment-Origin-ID": None if first else f"<{record_id}>",
            "WARC-Segment-Total-Length": len(block) if last and not first else None,
        }
        yield _record(fields, block[start : start + SEGMENT])


def write(pages: DataFrame, folder: str, archived_at: dt.datetime | None = None) -> None:
    """Archives ``pages`` (``record_id, uri, payload``, the payload binary; NULL is empty).

    Of equal payloads of at least LEAST_SHARED bytes, the record with the
    largest ``preference`` (a long) is stored and the others refer to it. Record
    ids are URIs, never NULL, and unique: of records that share one, readers
    can't tell the segments apart, and report them as incomplete. All records
    are dated ``archived_at``, by default now.
    """
    date = (archived_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("payload", F.lit(b""))
    pages = pages.select("record_id", "uri", "preference", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    originals = (
        pages.where(F.length("payload") >= LEAST_SHARED).groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"), F.max_by("record_id", "preference").alias("original")).where("n > 1").drop("n")
    )
    original = F.when(F.col("original") != F.col("record_id"), F.col("original"))
    chosen = pages.join(originals, "digest", "left").select("record_id", "uri", "payload", "digest", original.alias("original"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = batch.slice(i, 256).to_pylist()
                out = [r for row in rows for r in records(row["record_id"], row["uri"], row["payload"], row["digest"], row["original"], date)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    # The text writer stores a string's bytes as they are, and the separator ends each record.
    lines = chosen.mapInArrow(written, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(folder, compression="gzip")


_FIELDS = {
    "record_id": "WARC-Record-ID", "type": "WARC-Type", "uri": "WARC-Target-URI", "digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To", "origin": "WARC-Segment-Origin-ID", "segment": "WARC-Segment-Number",
    "total": "WARC-Segment-Total-Length",
}


def parse(archive: bytes) -> Iterator[dict]:
    """The records of an archive file, compressed or not. Raises ValueError where none begins."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while at < len(data):
        if not data.startswith(b"WARC/", at):
            raise ValueError(f"no record begins at byte {at}")
        end = data.index(b"\r\n\r\n", at)
        named = dict(re.findall(r"([^:\r\n]+):[ \t]*([^\r\n]*)", data[data.index(_LINE, at) : end].decode("utf-8", "replace")))
        named = {k.lower(): v for k, v in named.items()}
        row = {k: named.get(v.lower(), "").strip("<>") or None for k, v in _FIELDS.items()}
        size = int(named["content-length"])
        yield row | {k: row[k] and int(row[k]) for k in ("segment", "total")} | {"block": data[end + 4 : end + 4 + size]}
        at = end + 4 + size + 4


def _payload(blocks: Column) -> Column:
    """``payload`` of an HTTP response, without its transfer framing, and the ``length`` it states; NULL if broken."""

    @F.arrow_udf("struct<payload:binary,length:long>")
    def decoded(batch: pa.Array) -> pa.Array:
        payloads, lengths = [], []
        for block in batch:
            head, _, body = (block.as_py() or b"").partition(b"\r\n\r\n")
            stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
            try:
                payloads.append(unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head) else body)
            except ValueError:
                payloads.append(None)
            lengths.append(int(stated[1]) if stated else None)
        return pa.StructArray.from_arrays([pa.array(payloads, pa.binary()), pa.array(lengths, pa.int64())], ["payload", "length"])

    return decoded(blocks)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The responses and revisits in the archives of a folder.

    ``record_id, type, uri, digest, refers_to, complete, payload, length``. A
    response with a missing segment, a wrong total length or broken framing isn't
    ``complete`` and has no payload. ``length`` is that of the payload; for a
    revisit, whose payload is elsewhere, the one that it states.
    """
    kinds = {k: pa.int64() if k in ("segment", "total") else pa.string() for k in _FIELDS} | {"block": pa.binary()}

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for row in parse(archive.as_py()):
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds.items()))
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds.items()))

    schema = ", ".join(f"{k} {'long' if v == pa.int64() else 'binary' if v == pa.binary() else 'string'}" for k, v in kinds.items())
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    found = files.mapInArrow(parsed, schema)
    # Only records in segments have a segment number; all the others needn't be grouped.
    whole, parts = found.where("segment is null"), found.where("segment is not null")
    about = [F.max(F.when(F.col("origin").isNull(), F.col(c))).alias(c) for c in ("type", "uri", "digest", "refers_to")]
    joined = parts.groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *about, F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts")
    )
    numbers = F.col("parts.segment") == F.sequence(F.lit(1), F.size("parts")).cast("array<long>")
    block = F.concat_ws("", F.transform("parts", lambda p: p["block"].cast("string"))).cast("binary")
    columns = ["record_id", "type", "uri", "digest", "refers_to"]
    joined = joined.select(*columns, F.when(numbers & (F.length(block) == F.col("total")), block).alias("block"))
    both = whole.select(*columns, "block").unionByName(joined)
    out = both.withColumn("http", _payload(F.col("block")))
    revisit = F.col("type") == "revisit"
    payload = F.when(~revisit & F.col("block").isNotNull(), F.col("http.payload"))
    return out.select(
        *columns,
        F.coalesce(revisit | payload.isNotNull(), F.lit(False)).alias("complete"),
        payload.alias("payload"),
        F.when(revisit, F.col("http.length")).otherwise(F.length(payload)).cast("long").alias("length"),
    )
