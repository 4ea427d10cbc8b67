"""Document fingerprints by content-defined chunking.

A rolling gear hash over the bytes of a text decides where to cut, so equal
passages are cut alike wherever they stand, and an edit changes only the
chunks around it.  Cuts are normalised: rare before a chunk has its usual
size and frequent after it, so that chunks are of similar size.  A text's
fingerprint is the set of its chunks' digests with their lengths; the share
of one fingerprint's length that another holds measures containment.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.texts import whole

LEAST, USUAL, MOST = 16, 64, 256  # bytes in a chunk
LENGTH_BITS = 9                   # low bits of a fingerprint's entry that hold the chunk's length
_RARE, _FREQUENT = 0xFF00, 0xF000 # hash bits that are zero at a cut before and after the usual size

_gear = np.frombuffer(b"".join(blake2b(bytes([b]), digest_size=2).digest() for b in range(256)), np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash after each byte.  It has 16 bits and moves one up with every
    byte, so it depends on the last 16 bytes only: no more than a chunk has."""
    hashes = _gear[data]
    for step in (1, 2, 4, 8):  # hashes of 2, 4, 8 and 16 bytes from two of half as many
        hashes[step:] += hashes[:-step] << np.uint16(step)
    return hashes


def cut(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``."""
    hashes = gear_hashes(np.frombuffer(data, np.uint8))
    frequent = np.flatnonzero(hashes & _FREQUENT == 0)
    rare = (frequent[hashes[frequent] & _RARE == 0] + 1).tolist()
    frequent = (frequent + 1).tolist()
    ends, start, size = [], 0, len(data)
    rare.append(size)
    frequent.append(size)
    while size - start > LEAST:
        end = rare[bisect_left(rare, start + LEAST)]
        if end >= start + USUAL:
            end = min(frequent[bisect_left(frequent, start + USUAL)] if start + USUAL < size else size, start + MOST)
        ends.append(end)
        start = end
    return ends if start == size else [*ends, size]


def fingerprint_of(data: bytes) -> list[int]:
    """Sorted chunk digests, each with its chunk's length in the low bits."""
    start, found = 0, set()
    for end in cut(data):
        digest = int.from_bytes(blake2b(data[start:end], digest_size=8).digest(), "big", signed=True)
        found.add(digest >> LENGTH_BITS << LENGTH_BITS | (end - start))
        start = end
    return sorted(found)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _fingerprint(column: pa.Array) -> pa.Array:
    return pa.array((fingerprint_of(t.as_buffer().to_pybytes()) for t in column.cast(pa.binary())), pa.list_(pa.int64()))


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a whole text, as an array; NULL counts as empty, and an
    empty text has no chunks."""
    return _fingerprint(whole(text))


def _length(entries: Column) -> Column:
    return F.aggregate(entries, F.lit(0).cast("long"), lambda sum, e: sum + e.bitwiseAND(F.lit((1 << LENGTH_BITS) - 1)))


def containment(own: Column, other: Column) -> Column:
    """Share of the fingerprint ``own`` that ``other`` holds, by length: 1 for
    equal fingerprints, two empty ones too, and 0 for an empty one otherwise."""
    return (F.when(own == other, 1.0).when(F.size(own) == 0, 0.0)
            .otherwise(_length(F.array_intersect(own, other)) / _length(own)))


def as_text(entries: Column) -> Column:
    """A fingerprint as hexadecimal numbers with commas between them."""
    return F.array_join(F.transform(entries, lambda e: F.lower(F.hex(e))), ",")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``fingerprint``.  Equal texts
    have equal fingerprints; repeated rows and those without id have theirs.
    Other columns are neither read nor returned."""
    return docs.select(F.col(id_col), fingerprint(text_col).alias("fingerprint"))
