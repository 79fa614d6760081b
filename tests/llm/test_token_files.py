"""Token files against the tokenizer's own encoding, as a whole and token by token."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from turnstile.llm import token_files
from turnstile.paths import new_run_root


def model_path(name=token_files.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_all_documents(spark, odd_dir):
    tokenizer, start, expected = Tokenizer.from_file(model_path()), 0, []
    rows = pq.read_table(os.path.join(odd_dir, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        expected.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.documents_in_token_files(spark, odd_dir).collect())) == expected


def test_any_token_is_read_by_few_bytes():
    pick = np.random.default_rng(4)
    ids = (2 ** (pick.random(50_000) * 32)).astype(np.uint32)
    data = token_files.pack(3, 5, np.array([9, 0]), np.array([True, False]), np.array([20_000, 30_000]), ids)
    asked = []

    def read(offset, size):
        asked.append(size)
        return data[offset : offset + size]

    file = token_files.TokenFile(read)
    assert (file.partition, file.number, file.size, file.doc_ids(), file.starts().tolist()) == (3, 5, 50_000, [9, None], [0, 20_000, 50_000])
    asked.clear()
    places = [0, 511, 512, 513, 49_999, *pick.integers(0, 50_000, 300).tolist()]
    assert [file.token(p) for p in places] == ids[places].tolist()
    assert max(asked) <= token_files.STRETCH_BITS // 8 and sum(asked) < 300 * len(places)
    assert np.array_equal(file.tokens(0, 50_000), ids) and np.array_equal(file.tokens(700, 1700), ids[700:1700])


def test_files_of_bounded_size_in_order(spark):
    texts = [None, "", *[f"made up words {i} " * (i + 1) for i in range(40)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    path = new_run_root(spark, "small-files")
    token_files.write_token_files(docs, model_path(), path, file_tokens=100)
    found = token_files.read_token_files(spark, path).join(token_files.file_starts(spark, path), ["partition", "file"]).collect()
    found = sorted(found, key=lambda r: r["start"] + r["begin"])
    assert [r["doc_id"] for r in found] == list(range(42)) and len({(r["partition"], r["file"]) for r in found}) > 20
    ends = np.cumsum([len(r["ids"]) // 4 for r in found])
    assert [r["start"] + r["begin"] for r in found] == [0, *ends[:-1].tolist()]


@pytest.mark.parametrize("name", [token_files.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_keeps_white_space_where_the_tokenizer_does(name):
    texts = ["The mark \x01 itself, 3.5% OFF!? a,.b don't.re a.'s ÉCOLE, İ.x e\u0301.", "A made-up  text,\n\twith it's own spaces ", "é ́x", "", None, " "]
    texts += [f"{chr(c)}.{chr(c)}" for c in range(0x20, 0x250)]
    encoder, plain = token_files.Encoder(model_path(name)), Tokenizer.from_file(model_path(name))
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    assert counts.tolist() == [len(x) for x in expected] and ids.tolist() == sum(expected, [])
