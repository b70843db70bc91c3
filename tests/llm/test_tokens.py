"""Token counts and token files against the tokenizer libraries on whole texts."""

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from texts import odd_texts
from utxolake.llm.token_counts import PieceCounter, token_counts
from utxolake.llm.token_files import read_token_files, token_checksums, write_token_files


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_token_counts_equal_the_library(spark, folder):
    model, texts = os.path.join(folder, "piece_bpe_32k.model"), odd_texts()
    library = SentencePieceProcessor(model_file=model)
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)]
    rows = token_counts(frame(spark, texts), model, limit=50).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens) for r in rows] == want
    assert [r.over_limit for r in rows] == [n > 50 for *_, n in want]
    assert token_counts(frame(spark, texts).limit(0), model).count() == 0


@pytest.mark.parametrize("batch_chars", [1, 7, 64])
def test_cut_texts_count_as_whole_ones(folder, batch_chars):
    model, texts = os.path.join(folder, "piece_bpe_32k.model"), odd_texts(seed=batch_chars)
    library = SentencePieceProcessor(model_file=model)
    counter = PieceCounter(model, batch_chars)
    assert max(len(list(counter.parts(t or ""))) for t in texts) > 10
    assert counter(iter(texts)) == [len(library.encode(t or "")) for t in texts]


def test_token_files_round_trip(spark, folder, tmp_path):
    file, texts = os.path.join(folder, "byte_bpe_50k.json"), odd_texts()
    library, path = Tokenizer.from_file(file), str(tmp_path / "tokens")
    write_token_files(frame(spark, texts).repartition(5), path, file)
    rows = read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.tokens) == (start, len(ids), ids)
        start += len(ids)
    sums = {r.doc_id: r.ids_crc32 for r in token_checksums(spark, path).collect()}
    assert sums == {r.doc_id: zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in rows}


def test_token_file_layout(spark, folder, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(frame(spark, odd_texts()), path, os.path.join(folder, "byte_bpe_50k.json"))
    files = [pq.ParquetFile(os.path.join(path, f)) for f in sorted(os.listdir(path)) if f.endswith(".parquet")]
    last = -1
    for file in (f for f in files if f.metadata.num_rows):
        ids = file.read(["doc_id"])["doc_id"].to_pylist()
        assert ids == sorted(ids) and ids[0] > last  # files follow each other in document order
        last = ids[-1]
        columns = {c.path_in_schema: c for c in map(file.metadata.row_group(0).column, range(4))}
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
        assert all(c.has_offset_index for c in columns.values())


def test_token_files_of_odd_tables(spark, folder, tmp_path):
    file = os.path.join(folder, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, "c", 5)], "doc_id long, text string, tokens int")
    write_token_files(docs, str(tmp_path / "odd"), file)
    rows = read_token_files(spark, str(tmp_path / "odd")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (1, 2, 3), (1, 5, 3)]
    write_token_files(docs.limit(0), str(tmp_path / "empty"), file)
    assert read_token_files(spark, str(tmp_path / "empty")).count() == 0
