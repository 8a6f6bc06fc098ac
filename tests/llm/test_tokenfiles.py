"""Token counts in flat files."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidings.llm.tokenfiles import token_counts

END = 7


def expected(name, ids):
    """Documents found by walking through the ids one by one."""
    found, start = [], 0
    for at, token in enumerate(ids):
        if token == END:
            found.append((name, len(found), start, at - start, True))
            start = at + 1
    return found + ([(name, len(found), start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("width", [2, 4])
def test_documents_across_blocks(spark, width):
    rng = random.Random(width)
    files = {f"f{k}": [END if rng.random() < share else rng.choice([0, 8, 1792, 60_000]) for _ in range(rng.randint(1, 400))]
             for k, share in enumerate([0, 0.01, 0.1, 0.5, 0.9, 1] * 4)}
    files |= {"empty": [], "ends on a block": [1] * 15 + [END], "starts a block": [1] * 16 + [END] + [2] * 40}
    rows = [(name, bytearray(np.array(ids, f"<u{width}").tobytes())) for name, ids in files.items()] + [("null", None)]
    rows.append(("odd byte", bytearray(np.array([1, END], f"<u{width}").tobytes() + b"\1")))
    df = spark.createDataFrame(rows, "path string, content binary").repartition(5)
    got = [tuple(r) for r in token_counts(df, END, width, block_bytes=16 * width).collect()]
    files["odd byte"] = [1, END]
    assert sorted(got) == sorted(x for name, ids in files.items() for x in expected(name, ids))


def test_files_too_large_to_be_read_whole(spark, tmp_path):
    rng = random.Random(3)
    files = {f"f {k} é%20": [rng.choice([END, 8, 1792, 60_000]) for _ in range(k * 700)] for k in range(5)}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes() + b"\1")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 100)
    try:
        counts = token_counts(spark.read.format("binaryFile").load(str(tmp_path)), END, block_bytes=64)
        got = [(r["path"].rsplit("/", 1)[1], *r[1:]) for r in counts.collect()]
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert sorted(got) == sorted(x for name, ids in files.items() for x in expected(name, ids))


def test_no_files(spark):
    assert token_counts(spark.createDataFrame([], "path string, content binary"), END).collect() == []
