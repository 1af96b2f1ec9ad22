import gzip
import hashlib
import io
import math
import zlib

import numpy as np
import pytest

from bizlens.llm.vector_search import build_index, search, usable_vectors
from bizlens.llm.warc import gzip_members, parse_archive, read_archives, write_archives, with_payloads
from bizlens.session import run_folder


def nearest(ids, vectors, query, k):
    own = ids.index(query)
    scores = [(-float(np.sum(vectors[own] * v)), i) for i, v in zip(ids, vectors, strict=True) if i != query]
    return [i for _, i in sorted(scores)[:k]]


def test_search_is_exact_without_relaxation(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)) * rng.uniform(0.2, 3, size=(1500, 1))
    vectors[100:400] = vectors[100]  # a vector that a fifth of the rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    queries = table.where("id % 50 = 0")
    index = build_index(table, shard_rows=600)
    found = search(index, queries, k=20, block_rows=12).collect()
    ids = list(range(1500))
    for q in range(0, 1500, 50):
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == q)
        assert [v for _, v in own] == nearest(ids, vectors, q, 20)
    relaxed = {(r.query_id, r.vec_id) for r in search(index, queries, k=20, relaxation=1.2).collect()}
    assert len(relaxed & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(found)


def test_vectors_that_cannot_be_compared_take_no_part(spark):
    rows = [
        (0, [1.0, 2.0], 1), (1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, None], 1), (4, [math.nan, 1.0], 1),
        (5, [math.inf, 1.0], 1), (6, [1.0], 1), (7, [2.0, 1.0], 1), (7, [2.0, 1.0], 1), (None, [1.0, 1.0], 1), (8, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    usable = usable_vectors(table, "vec_id", "embedding")
    assert sorted(r.id for r in usable.collect()) == [0, 6, 7, 7]
    got = sorted(tuple(r) for r in search(build_index(usable), usable.where("id < 7"), k=20).collect())
    assert got == [(0, 1, 7, 4.0), (0, 2, 7, 4.0)]
    assert search(build_index(usable.limit(0)), usable.limit(0)).count() == 0


# Made-up payloads: one looks like a WARC record itself.
LONG = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 30
PAGES = [
    (1, "http://a/", LONG), (2, "http://b/\r\nX: y", LONG), (3, None, LONG), (4, "http://c/", "short"),
    (5, "http://d/", "short"), (6, "http://e/", None), (7, "http://f/", ""), (None, "http://g/", "z" * 200_000)]


def test_archives_hold_each_payload_once_and_read_back(spark):
    table = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    path = run_folder(spark, "test") + "/archives"
    write_archives(table, path, archive_bytes=700)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (1, 2)
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)
    whole = with_payloads(read_archives(spark, path)).collect()
    assert sorted((str(r.page_id), bytes(r.payload)) for r in whole) == sorted(
        (str(page_id), (html or "").encode()) for page_id, _, html in PAGES)
    alone = with_payloads(read_archives(spark, path).where("record_type = 'revisit'")).collect()
    assert [r.payload for r in alone] == [None, None]
    empty = run_folder(spark, "test") + "/archives"
    write_archives(table.limit(0), empty)
    assert read_archives(spark, empty).count() == 0


def members(content):
    while content:
        one = zlib.decompressobj(wbits=31)
        yield one.decompress(content)
        content = one.unused_data


def test_every_record_can_be_read_by_itself(spark, tmp_path):
    table = spark.createDataFrame(
        [(i, "http://a/", f"{i} é" * 300) for i in range(50)], "page_id long, url string, html string").coalesce(2)
    write_archives(table, str(tmp_path / "archives"), archive_bytes=2000)
    files = [f.read_bytes() for f in (tmp_path / "archives").rglob("part-*")]
    assert len(files) > 2 and max(map(len, files)) <= 2000
    found = []
    for record in (m for f in files for m in members(f)):
        [(headers, payload)] = parse_archive(io.BytesIO(record))
        found.append((headers["warc-record-id"], payload.decode()))
    assert sorted(found) == sorted((f"<urn:page:{i}>", f"{i} é" * 300) for i in range(50))


def test_long_records_span_members():
    record = bytes(range(256)) * (1 << 17)
    packed = gzip_members(record)
    assert packed[-1] == 0 and b"".join(members(packed)) == record


def test_a_damaged_archive_raises(tmp_path):
    # Deliberately corrupted: a record must begin with its version.
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"HTTP/1.1 200 OK\r\n\r\n"))
    with gzip.open(tmp_path / "a.gz") as stream, pytest.raises(ValueError, match="not a WARC record"):
        list(parse_archive(stream))
