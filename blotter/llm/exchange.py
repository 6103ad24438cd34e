"""Blocks of texts that ask parts of a corpus-wide table, each about its own sorted 64-bit keys.

A block sends each distinct key once, to the part that the key's high bits name, and
gets the answers back in the order of its keys. So a key is at most one entry a block,
however often it occurs, and parts fill evenly. There are as many parts as the corpus needs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

# About as many words, and as many keys, go to one part.
PART_ENTRIES = 2_000_000


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def to_parts(block: int, order: int, parts: int, keys: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """A row for each part that has some of the sorted `keys`, with these keys and their packed `values`."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    ends = np.append(starts[1:], len(part)).astype(np.int64)
    cut = lambda array, write: pa.array([write(array[a:b]) for a, b in zip(starts, ends)], pa.binary())
    n = len(starts)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, order, np.int32)), pa.array(part[starts].astype(np.int64)), pa.array(np.full(n, block, np.int64)),
         cut(keys, np.ndarray.tobytes), *(cut(array, packed) for array in values.values())], ["order", "part", "block", "keys", *values])


def sent(*values: str) -> str:
    """Schema of what `to_parts` gives."""
    return ", ".join(["`order` int, part bigint, block bigint, keys binary", *(f"{v} binary" for v in values)])


def gathered(rows: pa.Table, **kinds: type) -> list[np.ndarray]:
    """All keys that blocks sent to a part, and their values."""
    keys = np.concatenate([np.frombuffer(k, np.uint64) for k in rows.column("keys").to_pylist()])
    return [keys, *(np.concatenate([unpacked(v, kind) for v in rows.column(name).to_pylist()]) for name, kind in kinds.items())]


def to_blocks(rows: pa.Table, **answers: np.ndarray) -> pa.Table:
    """Answers to all keys of a part, in the order of `gathered`, cut into a row for each block again."""
    ends = np.cumsum([len(k) // 8 for k in rows.column("keys").to_pylist()])[:-1]
    return pa.table({name: rows.column(name) for name in ("order", "part", "block")} | {
        name: pa.array(map(packed, np.split(array, ends)), pa.binary()) for name, array in answers.items()})


def answered(rows: pa.Table, name: str, kind: type, order: int) -> np.ndarray:
    """What all parts answered a block, in the order of its keys."""
    found = zip(rows.column("part").to_pylist(), rows.column("order").to_pylist(), rows.column(name).to_pylist())
    return np.concatenate([np.zeros(0, kind), *(unpacked(data, kind) for _, o, data in sorted(f for f in found if f[1] == order))])
