"""Token ids and packing into sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidings.llm.packing import CAPACITY, END_OF_DOCUMENT, pack, packed_documents, plan, token_pieces
from tidings.llm.tokens import token_ids, vocabulary

# Made-up texts with odd characters and spacing.
TEXTS = ["", " ", "Hello world's  end\n\n\tx", "naïve café — 12,345.67 €", "日本語のテキスト。𝄞", "a" * 5000, " " * 3000 + "x", "<|endoftext|> in text",
         "don't DON'T  we'll\r\n", "\x00\x7f", "é" * 700, "word " * 2500]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_tokenizer_file(tokenizer):
    words = vocabulary()
    for text in TEXTS:
        assert token_ids(text, words).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert token_ids(None, words).tolist() == []


@pytest.mark.parametrize("seed, pieces, most", [(1, 30_000, 1.005), (2, 300, 1.03), (3, 1, 1.0), (4, 0, 1.0)])
def test_plans_are_whole_and_tight(seed, pieces, most):
    rng = random.Random(seed)
    counts = Counter(rng.choice([rng.randint(1, CAPACITY), rng.randint(1, 300), CAPACITY]) for _ in range(pieces))
    filled, given = defaultdict(list), defaultdict(set)
    for run in plan(counts):
        for k in range(run.count):
            filled[run.sequence + k // run.each].append((run.offset + k % run.each * run.length, run.length))
            given[run.length].add(run.first + k)
    assert {n: len(s) for n, s in given.items()} == dict(counts)
    assert all(max(s) == counts[n] - 1 for n, s in given.items())
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= CAPACITY
    assert len(filled) <= most * -(-sum(n * c for n, c in counts.items()) // CAPACITY) + 1


def test_documents_come_back_from_their_sequences(spark, tmp_path, tokenizer):
    rows = [*enumerate(TEXTS * 3), (None, None), (7, "same id"), (7, "same id"), (99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("clash")).withColumn("ids", F.lit(0))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = pack(token_pieces(docs, vocabulary()).withColumn("offset", F.lit("clash")), ["doc_id", "piece", "start", "ids"]).collect()
    expected = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [END_OF_DOCUMENT])) for i, t in rows)
    by_doc = defaultdict(list)
    for r in sorted(pieces, key=lambda r: r["piece"]):
        assert r["length"] == len(r["ids"]) // 4 and (r["piece"] == 0 or r["length"] == CAPACITY)
        by_doc[r["doc_id"]].append(r)
    single = {i: ids for (i, ids), n in expected.items() if n == 1 and i not in (None, 7)}
    for i, ids in single.items():
        joined = b"".join(r["ids"] for r in by_doc[i])
        assert tuple(np.frombuffer(joined, "<u4")) == ids
        assert [r["start"] for r in by_doc[i]] == [sum(x["length"] for x in by_doc[i][:k]) for k in range(len(by_doc[i]))]
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= CAPACITY
    digests = packed_documents(spark, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["piece"], r["ids_crc32"]) for r in digests) == Counter(
        (r["doc_id"], r["piece"], zlib.crc32(r["ids"])) for r in pieces)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert packed_documents(spark, str(tmp_path)).collect() == []
