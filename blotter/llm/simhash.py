"""Near-duplicate texts by SimHash fingerprints.

A fingerprint keeps, for each of 64 bits, what most of the text's shingles have
there; similar texts differ in few bits. To find fingerprints that differ in at
most three bits without comparing all pairs, each is cut into two segments: one
of them then differs in one bit at most. A segment and its variants with one set
bit deleted form the index: two segments within one bit share an entry. Entries
that very many fingerprints share are indexed once more by the other segment, cut
in two again, so that only bounded groups are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from blotter.llm.components import connected
from blotter.llm.texts import map_texts
from blotter.session import cut_lineage

SEED = 42
GROUP = 1000
# Pairs of fingerprints that are compared at a time; larger groups go through memory in blocks.
COMPARED = 4_000_000


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles; zero for a text without words."""
    hashes, starts = [], []
    for text in pc.fill_null(texts, "").cast(pa.binary()).to_pylist():
        words = text.lower().split()
        starts.append(len(hashes))
        if len(words) > shingle:
            hashes += [xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(shingle)))]
        elif words:
            hashes.append(xxh64_intdigest(b" ".join(words), SEED))
    starts = np.array(starts, np.int64)
    counts = np.diff(np.append(starts, len(hashes)))
    out = np.zeros(len(texts), np.uint64)
    some = counts > 0
    if some.any():
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, starts[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > counts[some, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`key` and fingerprint (a 64-bit integer) of each row."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        prints = fingerprints_of(block.column("text"), shingle).view(np.int64)
        return pa.RecordBatch.from_arrays([block.column("key"), pa.array(prints)], ["key", "fingerprint"])

    kind = rows.schema["key"].dataType.simpleString()
    return map_texts(rows, "text", run, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def _variants(rest: Column, width: int) -> Column:
    """(half, value, other) of a `width`-bit value: each half as it is and with each set bit deleted."""
    half, mask = width // 2, (1 << width // 2) - 1
    low, high = rest.bitwiseAND(F.lit(mask)), F.shiftrightunsigned(rest, half).bitwiseAND(F.lit(mask))

    def entries(number: int, mine: Column, other: Column) -> Column:
        bits = [F.lit(0), *(F.lit(1 << i) for i in range(half))]
        kept = F.filter(F.array(*[b.cast("bigint") for b in bits]), lambda b: mine.bitwiseAND(b) == b)
        return F.transform(kept, lambda b: F.struct(F.lit(number).alias("half"), mine.bitwiseXOR(b).alias("value"),
                                                    other.alias("other")))
    return F.concat(entries(0, low, high), entries(1, high, low))


def _bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits signed integers differ."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _stars(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each member to the smallest one it reaches over steps of at most `distance` differing bits."""
    members = np.unique(members)
    n, step = len(members), max(1, COMPARED // len(members))
    close = lambda i: _bits(members[i:i + step, None], members) <= distance
    held = close(0) if step >= n else None
    root, before = np.arange(n), None
    while before is None or (root != before).any():
        before = root
        root = np.concatenate([np.where(close(i) if held is None else held, before, n).min(axis=1) for i in range(0, n, step)])
    linked = root < np.arange(len(members))
    return members[linked], members[root[linked]]


def _link_groups(batches, distance: int):
    """Links inside each group of fingerprints; pairs, by far the most, are compared all at once."""
    for batch in batches:
        groups = batch.column("members")
        sizes, members = np.diff(groups.offsets.to_numpy()), groups.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        a, b = (members[starts[sizes == 2] + i] for i in (0, 1))
        near = _bits(a, b) <= distance
        found = [(a[near], b[near])]
        found += [_stars(members[i:i + n], distance) for i, n in zip(starts[sizes > 2], sizes[sizes > 2])]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b"])


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in at most `distance` (up to 3) bits.

    `prints` has one column, fingerprint, without repeats. Members of one index
    entry are linked as a star, not pair by pair. Entries of over GROUP members
    are not compared: their members are indexed again by the bits still free,
    which are halved each time. With eight bits left a group is small by itself.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two segments with one deleted bit find up to three differing bits")
    rows = prints.select(F.lit(0).cast("bigint").alias("entry"), F.col("fingerprint").alias("rest"), "fingerprint")
    found = None
    for width in (64, 32, 16):
        cut = rows.select("entry", "fingerprint", F.explode(_variants(F.col("rest"), width)).alias("v"))
        cut = cut.select(F.xxhash64("entry", "v.half", "v.value").alias("entry"), F.col("v.other").alias("rest"),
                         "fingerprint")
        sizes = cut.groupBy("entry").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = cut_lineage(cut.join(sizes, "entry"))
        small = shared if width == 16 else shared.where(F.col("size") <= GROUP)
        linked = small.groupBy("entry").agg(F.collect_list("fingerprint").alias("members")).select("members").mapInArrow(
            lambda batches: _link_groups(batches, distance), "a bigint, b bigint")
        found = linked if found is None else found.union(linked)
        rows = shared.where(F.col("size") > GROUP).select("entry", "rest", "fingerprint")
        if width > 16 and rows.isEmpty():
            break
    return found


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """`key`, fingerprint and component_id of each row: the smallest key reachable over close fingerprints.

    Texts without words (null and empty ones too) have fingerprint zero and are
    linked like any others. Repeated rows stay; rows whose key is null belong to
    a component but never name it. Copies count once in the search.
    """
    prints = cut_lineage(fingerprints(docs, shingle, text, key))
    groups = cut_lineage(prints.groupBy("fingerprint").agg(F.min(key).alias("least")))
    members = connected(links(groups.select("fingerprint"), distance), "a", "b")
    named = groups.join(members, groups["fingerprint"] == members["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = named.join(names, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(key, "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of `docs`, with all their columns, that have the smallest key in their group of near-duplicates.

    Of rows that repeat key and text one stays; rows without a key come first.
    """
    named = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("copy"), F.struct("*").alias("row"))
    rows = named.select(F.struct("key", "copy").alias("id"), F.col(f"row.{text}").alias("text"))
    groups = near_duplicates(rows, shingle, distance, "text", "id")
    first = groups.where("id = component_id").select(F.col("id.key").alias("k"), F.col("id.copy").alias("c")).distinct()
    stay = named.join(first, F.col("key").eqNullSafe(F.col("k")) & (F.col("copy") == F.col("c")), "left_semi")
    return stay.dropDuplicates(["key", "copy"]).select("row.*")
