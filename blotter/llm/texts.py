"""Moving whole texts through Arrow tasks in blocks of bounded size, and word hashes as numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20
ASCII_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def blocks(batch: pa.RecordBatch, text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about `limit` bytes; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(rows: DataFrame, text: str, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply `fn` to bounded blocks of `rows` inside Spark's tasks."""
    def run(batches):
        for batch in batches:
            for block in blocks(batch, text):
                yield fn(block)
    return rows.mapInArrow(run, schema)


def pieces(column: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Texts cut at single spaces: a number for each piece, the distinct pieces it indexes, and where each text starts."""
    parts = pc.split_pattern(pc.fill_null(column, "").cast(pa.large_string()), " ")
    coded = parts.flatten().dictionary_encode()
    offsets = parts.offsets.to_numpy()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), offsets - offsets[0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more entry than texts)."""
    filled = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(filled.buffers()[1], np.int64, len(filled) + 1, filled.offset * 8)
    data = filled.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a public hash, murmur3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
STEP = np.uint64(0x9FB21C651E98DF25)


def powers(n: int, step: np.uint64 = STEP) -> np.ndarray:
    """`step` to the powers 0 to n-1, modulo 2**64."""
    out = np.full(n, step, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(raw: np.ndarray, offsets: np.ndarray, lower: bool = False, codes: np.ndarray = BYTE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word between ASCII white space, and the index of each text's first word.

    Words don't cross texts. With `lower`, A-Z count as a-z. Other `codes` for the 256 bytes give other hashes.
    """
    inside = ~ASCII_SPACES[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_of_texts = offsets[:-1][offsets[:-1] < len(raw)]
    first[starts_of_texts] = inside[starts_of_texts]
    starts = np.flatnonzero(first)
    if lower:
        raw = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    within = np.arange(len(raw))
    within[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, len(raw))))
    within[:starts[0]] = 0
    weight = powers(int(within.max()) + 1)[within]
    weight *= np.where(inside, codes[raw], np.uint64(0))
    return mix(np.add.reduceat(weight, starts)), np.searchsorted(starts, offsets)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
