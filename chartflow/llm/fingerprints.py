"""Order MinHash fingerprints: texts at a small edit distance share most of their slots.

Plain MinHash sees a text as a set of k-mers and cannot tell a reordered text from the
original. Order MinHash selects a few minimal k-mers per slot, numbered by occurrence so
that repeats count, and hashes them in the order in which they stand in the text. A slot
agrees only when the same k-mers follow each other in the same order.

Every slot ranks all k-mers of the text anew, however long it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chartflow.llm.hashing import BYTE_VALUES, STEP, mix, prefix_sums, run_hash, text_slices

K = 6
SLOTS = 64
MINIMA = 2
#: An odd factor for each slot, which puts 32-bit ranks in another order.
_FACTORS = (mix(np.arange(1, SLOTS + 1, dtype=np.uint64) * STEP) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
#: Ranks that are held at once; of a very long text, one slot's at a time.
_HELD = 1 << 18


def _numbered(kmers: np.ndarray) -> np.ndarray:
    """How often each k-mer has stood in the text before."""
    places = np.uint64(len(kmers).bit_length())
    # Sorting the hashes with the places in their last bits is faster than sorting places by hash.
    at = np.sort((kmers >> places << places) | np.arange(len(kmers), dtype=np.uint64))
    at = (at & ((np.uint64(1) << places) - np.uint64(1))).astype(np.int64)
    found = kmers[at]
    begin = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    number = np.zeros(len(kmers), np.uint64)
    number[at] = np.arange(len(kmers)) - np.repeat(begin, np.diff(begin, append=len(kmers)))
    return number


def order_minhash(kmers: np.ndarray) -> np.ndarray:
    """The slots of a text with these k-mer hashes, in text order."""
    ranks = (mix(kmers + _numbered(kmers) * STEP) >> np.uint64(32)).astype(np.uint32)
    lowest = np.empty((SLOTS, min(MINIMA, len(kmers))), np.int64)
    step = max(1, _HELD // len(kmers))
    for first in range(0, SLOTS, step):
        here = ranks * _FACTORS[first: first + step, None]
        for k in range(lowest.shape[1]):
            least = here.argmin(axis=1)
            lowest[first: first + step, k] = least
            here[np.arange(len(here)), least] = np.iinfo(np.uint32).max
    slots = np.zeros(SLOTS, np.uint64)
    for value in kmers[np.sort(lowest, axis=1)].T:
        slots = mix(slots * STEP + value)
    return (slots >> np.uint64(48)).astype(np.uint16)


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text: ``SLOTS`` groups of four hexadecimal digits.

    Works on UTF-8 bytes of the whole text. Null reads as empty; texts without any bytes share
    one fingerprint; a text shorter than a k-mer is a k-mer of its own.
    """
    found = []
    for _, _, data, offsets in text_slices(texts):
        sums = prefix_sums(BYTE_VALUES[data])
        for start, end in zip(offsets[:-1], offsets[1:]):
            first = np.arange(start, max(end - K + 1, start + (end > start)))
            slots = (order_minhash(run_hash(sums, first, np.minimum(first + K, end)))
                     if end > start else np.zeros(SLOTS, np.uint16))
            found.append(slots.astype(">u2").tobytes().hex())
    return pa.array(found, pa.string())


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    All ``MINIMA`` k-mers of a slot have to agree, so the root of the share of equal slots
    estimates the share of text in common.
    """
    equal = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)),
                     lambda k: one.substr(k * 4 + 1, F.lit(4)) == other.substr(k * 4 + 1, F.lit(4)))
    return F.pow(F.size(equal) / F.lit(SLOTS), F.lit(1 / MINIMA))
