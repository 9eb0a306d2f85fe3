"""WARC archives of web pages: writing with revisits and segments, and reading.

``write_archives`` stores each page as a ``response`` record, or as a short
``revisit`` record if another page has the same payload.  A record longer than a
segment is cut: its first part is followed by ``continuation`` records.
``read_archives`` gathers the parts of a record by its origin identifier, orders
them by segment number, checks their total length, and decodes the chunked
transfer coding of the payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.llm.joins import small_side
from ratesignals.session import fresh_dir, materialize, ship_package

#: Payloads of fewer bytes are always stored.
REVISIT_BYTES = 1000
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
#: Records in one archive file.
FILE_RECORDS = 5_000

_DATE = "1970-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer coding."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        if len(parts[-1]) != size or body[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("a chunk has another length than it states")
        at = line + 4 + size


def record(kind: str, identifier: str, block: bytes, **headers: object) -> bytes:
    """One record up to its last line end but one; the file's separator follows."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{identifier}>", "WARC-Date": _DATE}
    fields |= {name.replace("_", "-"): value for name, value in headers.items() if value is not None}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n"


def page_records(identifier: str, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> list[bytes]:
    """The records of one page: one revisit, or a response and its continuations."""
    common = {"WARC_Target_URI": " ".join((url or "").split()) or None, "WARC_Payload_Digest": f"sha1:{digest}"}
    if refers_to is not None:
        return [record("revisit", identifier, b"", WARC_Refers_To=f"<urn:page:{refers_to}>", **common)]
    block = _HTTP + chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) == 1:
        return [record("response", identifier, block, **common)]
    records = [record("response", identifier, parts[0], WARC_Segment_Number=1, **common)]
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        records.append(record("continuation", f"{identifier}:{number}", part, WARC_Segment_Number=number,
                              WARC_Segment_Origin_ID=f"<{identifier}>", WARC_Segment_Total_Length=total))
    return records


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record, by the lengths that they state."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        head = archive.index(b"\r\n\r\n", at)
        lines = archive[at:head].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        end = head + 4 + int(headers["content-length"])
        if end > len(archive):
            raise ValueError("the archive ends within a record")
        yield headers, archive[head + 4:end]
        at = end


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        found = [r for *key, url, payload, digest, refers_to in rows
                 for r in page_records(f"urn:page:{'' if key[0] is None else key[0]}:{key[1]}", url, payload, digest, refers_to)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["record"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes ``page_id, url, html`` as WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the
    largest ``page_id`` is stored and the others refer to it.  A null page has
    an empty payload.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    named = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    sizes = named.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    stored = materialize(sizes.where("n > 1").select(F.col("digest").alias("_digest"), "stored"), "repeated-payloads")
    joined = named.join(small_side(stored), F.col("digest") == F.col("_digest"), "left")
    refers_to = F.when(F.col("page_id") != F.col("stored"), F.col("stored"))
    records = joined.select("page_id", F.monotonically_increasing_id(), "url", "payload", "digest", refers_to).mapInArrow(_write, "record binary")
    # The text writer stores the bytes as they are and ends each record.
    records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(path)


_READ = pa.schema([("origin", pa.string()), ("kind", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()), ("bytes", pa.int64()),
                   ("number", pa.int32()), ("total", pa.int64()), ("part", pa.binary())])


def _page(identifier: str) -> int | None:
    number = identifier.strip("<>").split(":")[2]
    return int(number) if number else None


def payload_of(block: bytes) -> bytes:
    """Payload of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column(0):
            rows = []
            for headers, block in parse_records(archive.as_py()):
                kind, origin = headers["warc-type"], headers.get("warc-segment-origin-id", headers["warc-record-id"])
                row = dict.fromkeys(_READ.names) | {"origin": origin, "kind": kind}
                if kind == "revisit":
                    row |= {"refers_to": _page(headers["warc-refers-to"]), "digest": headers["warc-payload-digest"].partition(":")[2]}
                elif "warc-segment-number" in headers:
                    row |= {"number": int(headers["warc-segment-number"]), "part": block}
                    row["total"] = int(headers["warc-segment-total-length"]) if "warc-segment-total-length" in headers else None
                elif kind == "response":
                    payload = payload_of(block)
                    row |= {"digest": hashlib.sha1(payload).hexdigest(), "bytes": len(payload)}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=_READ)


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for origin, parts, total in zip(*(column.to_pylist() for column in batch.columns)):
            block = b"".join(p["part"] for p in parts)
            if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or len(block) != total:
                raise ValueError(f"segments of {origin} are missing or have another total length than stated")
            payload = payload_of(block)
            rows.append({"origin": origin, "digest": hashlib.sha1(payload).hexdigest(), "bytes": len(payload)})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([_READ.field(n) for n in ("origin", "digest", "bytes")]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page in the WARC files under ``path``.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    A revisit has the size and digest of the payload that it refers to.  A
    missing segment or a wrong length is an error.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    kinds = {"int64": "long", "int32": "int"}
    schema = ", ".join(f"{f.name} {kinds.get(str(f.type), f.type)}" for f in _READ)
    records = materialize(files.mapInArrow(_read, schema), "records")
    parts = records.where("number is not null").groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("number", "part"))).alias("parts"), F.max("total").alias("total"))
    joined = parts.mapInArrow(_join, "origin string, digest string, bytes long").select("origin", F.lit("response").alias("kind"), F.lit(None).cast("long").alias("refers_to"), "digest", "bytes")
    whole = records.where("number is null").select("origin", "kind", "refers_to", "digest", "bytes").union(joined)
    page = F.split(F.regexp_replace("origin", "[<>]", ""), ":")[2]
    whole = materialize(whole.select(F.when(page != "", page).cast("long").alias("page_id"), "kind", "refers_to", "digest", "bytes"), "payloads")
    wanted = whole.where("kind = 'revisit'").select("refers_to").distinct()
    stored = whole.where("kind = 'response'").join(wanted.withColumnRenamed("refers_to", "page_id"), "page_id", "left_semi")
    stored = stored.groupBy(F.col("page_id").alias("_page"), F.col("digest").alias("_digest")).agg(F.max("bytes").alias("_bytes"))
    result = whole.join(stored, (F.col("refers_to") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    return result.select("page_id", F.coalesce("bytes", "_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                         F.col("kind").alias("record_type"), "refers_to")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all ``pages`` to WARC files in the shared folder and reads them back."""
    path = fresh_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path)
