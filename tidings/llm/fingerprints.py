"""Locality-sensitive document fingerprints.

Every three consecutive bytes of a text are hashed to one of 512 buckets.  The
fingerprint keeps for each bucket the quarter of all buckets that its count
falls in, two bits each, and the text's length on a logarithmic scale.
Similar texts fill similar buckets, so their fingerprints differ little.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_BITS = 9
BUCKETS = 1 << BUCKET_BITS
#: Steps of the length code for one factor of e.
LENGTH_STEPS = 12
#: What two codes of a bucket add to the difference; opposite ends count double.
STEP_COST = np.array([[0, 1, 2, 6], [1, 0, 1, 2], [2, 1, 0, 1], [6, 2, 1, 0]], dtype=float)
#: Lengths may differ by so many steps at no cost; each further step costs 0.01, up to 0.3.
FREE_LENGTH_STEPS = 4


def digest(text: str | None) -> str:
    """The fingerprint of one text in hexadecimal; a null text counts as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    codes = np.zeros(BUCKETS, np.uint8)
    if len(data) >= 3:
        wide = data.astype(np.uint32)
        triplets = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1)
        triplets ^= triplets >> 15
        counts = np.bincount(triplets * np.uint32(0x85EBCA77) >> (32 - BUCKET_BITS), minlength=BUCKETS)
        quarters = [BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]
        for limit in np.partition(counts, quarters)[quarters]:
            codes += counts > limit
    length = min(255, round(LENGTH_STEPS * np.log1p(len(data))))
    packed = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return f"{length:02x}" + packed.astype(np.uint8).tobytes().hex()


def nearness(left: list[str], right: list[str]) -> np.ndarray:
    """How alike the fingerprints are, pair by pair: 1 for equal ones, 0 for no more than chance.

    The summed cost of the buckets is divided by what two unrelated
    fingerprints with the same shares of codes would cost, so that short
    texts, which leave most buckets empty, do not look alike for that.
    """
    def unpack(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.frombuffer(bytes.fromhex("".join(texts)), np.uint8).reshape(len(texts), 1 + BUCKETS // 4)
        return rows[:, 0].astype(int), (rows[:, 1:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).reshape(len(texts), BUCKETS)

    (left_length, a), (right_length, b) = unpack(left), unpack(right)
    shares = [np.stack([(x == code).mean(axis=1) for code in range(4)], axis=1) for x in (a, b)]
    chance = np.einsum("ni,ij,nj->n", shares[0], STEP_COST, shares[1])
    cost = STEP_COST[a, b].mean(axis=1)
    apart = np.divide(cost, chance, out=np.where(cost > 0, 1.0, 0.0), where=chance > 0)
    longer = np.clip(np.abs(left_length - right_length) - FREE_LENGTH_STEPS, 0, 30) / 100
    return np.clip(1 - apart - longer, 0, 1)


def fingerprint(text: Column) -> Column:
    """:func:`digest` of each text."""
    @F.pandas_udf("string")
    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(digest, na_action=None)
    return digests(text)


def likeness(left: Column, right: Column) -> Column:
    """:func:`nearness` of two fingerprints; null if either is null."""
    @F.pandas_udf("double")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        known = a.notna() & b.notna()
        found = pd.Series(np.nan, index=a.index, dtype=object).where(known, None)
        if known.any():
            found[known] = nearness(list(a[known]), list(b[known]))
        return found
    return near(left, right)
