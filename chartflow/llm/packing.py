"""Pack documents into training sequences by power-of-two decomposition.

Each document's token ids are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then the binary digits of the rest. A piece is a
sequence of its own, and batches take sequences of one length bucket, so nothing is
padded and no sequence holds tokens of two documents.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LONGEST = 1024
END_ID = 0
#: How a byte-level BPE vocabulary splits text before it merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern cannot take much longer runs of white space.
LONG_SPACE = 100_000


def _bytes_by_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and number the others from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def text_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function that gives the ids of ``tokenizers`` for a byte-level BPE vocabulary (its JSON text).

    tiktoken finds the same ids several times faster, but for special tokens and very long runs of
    white space; texts with either go to ``tokenizers`` itself.
    """
    stored, byte = json.loads(vocabulary), _bytes_by_character()
    special = [token["content"] for token in stored["added_tokens"]]
    ranks = {bytes(byte[c] for c in token): k for token, k in stored["model"]["vocab"].items()
             if token not in special}
    fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, special_tokens={}, mergeable_ranks=ranks)
    spaces = re.compile(r"\s{%d}" % LONG_SPACE)
    exact = cache(lambda: Tokenizer.from_str(vocabulary))

    def encode(text: str) -> list[int]:
        if any(token in text for token in special) or (len(text) >= LONG_SPACE and spaces.search(text)):
            return exact().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def binary_pieces(size: int, longest: int = LONGEST) -> list[int]:
    """Lengths, falling, that add up to ``size``; each is a power of two up to ``longest``."""
    rest = size % longest
    digits = [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]
    return [longest] * (size // longest) + digits


def pack(documents: DataFrame, vocabulary_file: str, longest: int = LONGEST,
         end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers. ``end_id``
    follows each document's ids; a null or empty text is that id alone. ``vocabulary_file`` holds a
    byte-level BPE vocabulary as ``tokenizers`` stores it; ``longest`` is a power of two.
    ``length`` names the bucket to batch by. Repeated rows and rows without an id are packed like
    any other. Other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary.value)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                rows, starts, pieces, totals = [], [], [], []
                for row, text in enumerate(batch.column("text")[begin: begin + 500].to_pylist(), begin):
                    ids, at = array("I", [*encode(text or ""), end_id]).tobytes(), 0
                    for length in binary_pieces(len(ids) // 4, longest):
                        rows.append(row)
                        starts.append(at)
                        pieces.append(ids[4 * at: 4 * (at + length)])
                        totals.append(len(ids) // 4)
                        at += length
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    "start": np.array(starts, np.int64),
                    "length": np.array([len(p) // 4 for p in pieces], np.int64),
                    "ids": pa.array(pieces, pa.binary()),
                    "doc_tokens": np.array(totals, np.int64)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text")
            .mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
