"""WARC archives in which each payload is stored once.

Records with equal payloads meet by digest; one becomes the response, the others become
revisit records that refer to it.  Archives are written by Spark, so they can lie in any
store that Spark reaches, and a lost task is written again as a whole.  Records have the WARC
1.1 format and are gzip members of their own, so a reader can start at any of them.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:page:"
#: A gzip member ends with the length of its content in four bytes, the highest one last.
#: It is zero below this length.
_MEMBER_BYTES = (1 << 24) - 1


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Which pages repeat the payload of another one: page_id, digest, refers_to.

    Of the pages whose payloads are equal and have at least ``min_bytes``, the one with the
    largest page_id is the original; all others come back with its id.  Only ids and
    digests are shuffled.  ``pages`` has page_id and payload.
    """
    headers = pages.where(F.octet_length("payload") >= min_bytes).select(
        "page_id", F.sha1("payload").alias("digest"))
    originals = headers.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1").select(F.col("digest").alias("shared"), "original")
    return headers.join(originals, F.col("digest") == F.col("shared")).where(
        "page_id < original").select(
        "page_id", "digest", F.col("original").alias("refers_to")).distinct()


def _header(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(CRLF))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{_RECORD_ID}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def warc_records(pages: DataFrame, date: Column, min_bytes: int = 1000) -> DataFrame:
    """One WARC record per page, in a column ``record`` without the closing blank lines."""
    revisits = resolve_revisits(pages, min_bytes)
    rows = pages.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
        _header("Content-Length", F.octet_length("payload").cast("string")), F.lit(CRLF))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")
    block = rows.select(
        "*", http.alias("http"), target.alias("target"),
        F.when(revisit, "").otherwise(F.col("payload")).alias("body"))
    return block.select(F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"))),
        _header("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("target")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            _header("WARC-Refers-To", _record_id(F.col("refers_to"))),
            _header("WARC-Profile", PROFILE))).otherwise(""),
        _header("Content-Type", "application/http; msgtype=response"),
        _header("Content-Length", (F.octet_length("http") + F.octet_length("body")).cast("string")),
        F.lit(CRLF), "http", "body",
    ).alias("record"))


def gzip_members(record: bytes) -> bytes:
    """A record as one gzip member, or as several in a row if it is longer than 16 MiB."""
    return b"".join(
        gzip.compress(record[at:at + _MEMBER_BYTES], mtime=0) for at in range(0, len(record), _MEMBER_BYTES))


def _compressed(archive_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compress records and number the archives of a task, each of at most ``archive_bytes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, size = 0, 0
        for batch in batches:
            archives, members = [], []
            for record in batch.column(0):
                member = gzip_members(record.as_py() + 2 * CRLF.encode())
                if size and size + len(member) > archive_bytes:
                    archive, size = archive + 1, 0
                size += len(member)
                archives.append(archive)
                members.append(member[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(archives, pa.int32()), pa.array(members, pa.binary())], ["archive", "member"])

    return run


def write_archives(pages: DataFrame, path: str, date: Column | None = None,
                   min_bytes: int = 1000, archive_bytes: int = 32 << 20) -> None:
    """Write a WARC record for every page to new archives in the folder ``path``.

    ``pages`` has page_id, url and html.  The payload is the html in UTF-8; null html is an
    empty payload, a null url an empty target, a null page_id an empty record id.  Payloads
    of fewer than ``min_bytes`` are always stored in full.  Repeated rows are records of
    their own; those that repeat the original's id are responses like it.  An empty table
    gives a folder without records.  ``date`` is the records' time, by default the current one.
    An archive has at most ``archive_bytes``, unless a single record is longer.

    Spark's text writer puts a separator after each row.  Here that is the zero byte with which
    every gzip member ends, so nothing stands between the members.
    """
    source = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    records = warc_records(source, now if date is None else date, min_bytes)
    members = records.select(F.col("record").cast("binary")).mapInArrow(
        _compressed(archive_bytes), "archive int, member binary")
    members.select("archive", F.col("member").cast("string")).write.partitionBy("archive").option(
        "lineSep", "\0").text(path)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers, by lower-case name, and the payload of each record of an archive.

    Reads record by record, by the lengths that the headers state.
    """
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = _headers(stream)
        block = stream.read(int(headers["content-length"]))
        payload = block.partition(b"\r\n\r\n")[2]
        fields = _headers(io.BytesIO(block))
        yield headers | {f"http-{k}": v for k, v in fields.items()}, payload


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, colon, value = line.decode("utf-8").partition(":")
        if colon:
            found[name.lower()] = value.strip()
    return found


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload
    (null for revisits).  Length and digest describe the full payload, for revisits as their
    headers state it.  A stored payload that does not match its digest raises an error.
    """

    def number(record_id: str | None) -> int | None:
        digits = (record_id or "").strip("<>").removeprefix(_RECORD_ID)
        return int(digits) if digits else None

    def row(headers: dict[str, str], payload: bytes) -> tuple:
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        stored = headers["warc-type"] == "response"
        if stored and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        return (
            number(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"],
            number(headers.get("warc-refers-to")), int(headers["http-content-length"]), digest,
            payload if stored else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for headers, payload in parse_archive(stream):
                        rows.append(row(headers, payload))
                        size += len(payload)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_arrays(_columns(rows), schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_arrays(_columns(rows), schema=schema)

    def _columns(rows: list[tuple]) -> list[pa.Array]:
        return [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)]

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, "
             "payload_bytes long, payload_digest string, payload binary")


def with_payloads(records: DataFrame) -> DataFrame:
    """The records of ``read_archives``, with revisits given the payload of their response.

    Only responses that are revisited are shuffled.  A revisit whose response is not among
    the records keeps a null payload.
    """
    key = ["refers_to", "payload_digest"]
    revisits = records.where("record_type = 'revisit'").drop("payload")
    originals = (
        records.where("record_type = 'response'")
        .select(F.col("page_id").alias("refers_to"), "payload_digest", "payload")
        .join(revisits.select(*key).distinct(), key, "left_semi")
        .dropDuplicates(key)
    )
    return records.where("record_type <> 'revisit'").unionByName(revisits.join(originals, key, "left"))
