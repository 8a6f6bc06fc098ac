"""Hashes of words and of runs of words, for whole batches of texts at once.

A run of values has the hash ``sum(value[i] * BASE ** (i - start))`` modulo
2 ** 64.  Prefix sums give the hashes of any number of runs in one pass of
numpy, and each is mixed at the end, so that its bits look random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
#: BASE times this is 1 modulo 2 ** 64.
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed in groups of about so many bytes, or one longer text alone.
GROUP_BYTES = 1 << 18
#: Rows of a batch that are worked on together, so that a worker needs little memory.
SLICE_ROWS = 500

_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: int, count: int) -> np.ndarray:
    """``base ** 0, base ** 1, ...``, kept for later calls."""
    if len(_powers[base]) < count:
        steps = np.full(max(count, GROUP_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Each value with its bits spread over all 64."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:end]`` for each pair of ``starts`` and ``ends``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(INVERSE, len(values) + 1)[starts])


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in small batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of texts: the first text's number, all words' hashes, and where each text's words begin.

    The last array has one more entry than the group has texts.  Words are
    runs of characters other than the ASCII white space 0x20, 0x09-0x0D; a
    null text has none.  With ``lower``, A-Z count as a-z.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1)
        group = data[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        word = ~_IS_SPACE[group]
        starts = word.copy()
        starts[1:] &= ~word[:-1]
        inside = bounds[:-1][bounds[:-1] < len(group)]
        starts[inside] = word[inside]
        ends = word.copy()
        ends[:-1] &= ~word[1:] | starts[1:]
        at, to = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        yield first, run_hashes((_LOWER_VALUES if lower else _BYTE_VALUES)[group], at, to), np.searchsorted(at, bounds)
        first = last
