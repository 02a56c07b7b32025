"""Vectorised hashing of words, word runs and byte strings in Arrow text columns.

Spark hands text to Python as Arrow batches. These helpers work on the UTF-8
buffer of a whole slice of documents at once, so the cost per document is a few
array operations and no Python loop over words. All hashes are 64-bit and
depend on the content alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD1B54A32D192ED03)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_VALUES = BYTE_VALUES[_LOWER]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True
#: ASCII bytes other than letters and digits: white space, punctuation and control characters.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    up = np.full(size, BASE, dtype=np.uint64)
    down = np.full(size, np.uint64(pow(int(BASE), -1, 1 << 64)), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``run_hash`` takes the hash of any run of ``values``."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return sums, down


def run_hash(sums: tuple[np.ndarray, np.ndarray], start, end) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, wherever the run stands."""
    total, down = sums
    return mix((total[end] - total[start]) * down[start])


def text_slices(texts: pa.Array,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets) for runs of rows of about ``limit`` bytes.

    A row is never cut, so a longer text gets a slice of its own. Null reads as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and each row's first word in that array.

    A word is a run of bytes that ``between`` does not mark.
    """
    rows = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64)
    inside = ~between[data]
    new_row = np.zeros(len(data) + 1, dtype=bool)
    new_row[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~new_row[:-1]
    after = np.concatenate((inside[1:], [False])) & ~new_row[1:]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    words = run_hash(prefix_sums(LOWER_VALUES[data]), start, end)
    return words, np.searchsorted(start, offsets)


def word_runs(words: np.ndarray, first: np.ndarray, size: int,
              short_rows: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, position in the row) of every run of ``size`` words within a row.

    With ``short_rows``, a row of fewer words gives its whole sequence as one run.
    """
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(words)) - first[row]
    whole = at + size <= counts[row]
    total = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        total += words[k: k + len(total)] * np.uint64(pow(int(STEP), k, 1 << 64))
    keep = np.flatnonzero(whole)
    hashes, rows, places = mix(total[keep]), row[keep], at[keep]
    if short_rows:
        short = np.flatnonzero((counts > 0) & (counts < size))
        sums = prefix_sums(words)
        one = run_hash(sums, first[short], first[short] + counts[short])
        order = np.argsort(np.concatenate((rows, short)), kind="stable")
        hashes = np.concatenate((hashes, one))[order]
        rows = np.concatenate((rows, short))[order]
        places = np.concatenate((places, np.zeros(len(short), np.int64)))[order]
    return hashes, rows, places
