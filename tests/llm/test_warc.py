"""WARC archives: exact round trips of pages made up for the test."""

import gzip
import hashlib
import os
from base64 import b32encode
from collections import defaultdict

import pytest

from utxolake.llm import warc

PAGES = [
    (5, "http://a.example/ü b\r\nX: 1", "<p>same</p>"), (3, "http://b.example/", "<p>same</p>"), (9, None, "<p>same</p>"),
    (1, "http://c.example/", None), (2, "http://d.example/", ""), (4, "http://e.example/", "é" * 5000), (6, "", "\r\n\r\nWARC/1.1\r\n"),
    (7, "http://f.example/", "x" * 1000), (7, "http://f.example/", "x" * 1000), (None, "http://g.example/", "no id"),
]


@pytest.mark.parametrize("chunk_bytes", [100, 1 << 20])
def test_round_trip(spark, tmp_path, monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc, "CHUNK_BYTES", chunk_bytes)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, str(tmp_path / "w"))
    records = defaultdict(list)
    for name in os.listdir(tmp_path / "w" / "archives"):
        with gzip.open(tmp_path / "w" / "archives" / name) as stream:
            for row in warc.record_chunks(stream):
                records[row["id"]].append(row)
    first = {}
    for i, _, html in PAGES:
        first[html or ""] = min(i or 99, first.get(html or "", 99))
    for i, _, html in PAGES:
        payload, chunks = (html or "").encode(), records[str(i) if i else None]
        last = [c for c in chunks if c["is_last"]]
        assert {c["bytes_so_far"] for c in last} == {len(payload)} and all(c["intact"] for c in chunks)
        assert {c["digest_so_far"] for c in last} == {b32encode(hashlib.sha1(payload).digest()).decode()}
        if i is None or first[html or ""] == i:
            assert {c["record_type"] for c in chunks} == {"response"}
            assert b"".join(c["data"] for c in chunks) == payload * len(last)
            assert max(len(c["data"]) for c in chunks) <= chunk_bytes
        else:
            assert [(c["record_type"], c["refers_to"]) for c in chunks] == [("revisit", str(first[html or ""]))]
    assert warc.read_archives(spark, str(tmp_path / "w")).filter("is_last").count() == len(PAGES)


def test_damage_is_seen(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(PAGES[:1], "page_id long, url string, html string"), str(tmp_path / "w"))
    path = tmp_path / "w" / "archives"
    name = os.listdir(path)[0]
    content = gzip.decompress((path / name).read_bytes())
    import io
    assert [r["intact"] for r in warc.record_chunks(io.BytesIO(content.replace(b"same", b"lame")))] == [False]
    with pytest.raises(EOFError):
        list(warc.record_chunks(io.BytesIO(content[:-10])))


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0
