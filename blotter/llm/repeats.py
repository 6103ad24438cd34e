"""Removing long passages that occur earlier in the corpus.

The corpus is a de Bruijn graph: its edges are windows of `span` words. Most windows
occur once, and a window that occurs twice has a smallest word-gram that does too. So
these grams are counted first, and only windows around repeated ones are looked up in
the whole corpus: each gets the document and place where it starts first. Neighbouring
windows whose first places are neighbours too form one path without branches, that is,
one long passage with one source. Its words are compared with those at the source before
anything is removed; should different words ever have met, all is hashed anew.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from blotter.llm import exchange
from blotter.llm.exchange import answered, gathered, packed, sent, to_blocks, to_parts
from blotter.llm.texts import BYTE_CODES, STEP, map_texts, mix, powers, text_bytes, word_hashes
from blotter.session import new_folder, remove_folder, without_old_shuffles

# The shorter the gram, the fewer of them are counted; chance repeats of this many words are rare.
GRAM = 4
PLACE_BITS = 30
STEP_BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
LAST_KEY = (1 << 63) - 1
# Hashing starts with the first of these numbers; the next is for the case that different words met.
SEEDS = (1, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)


def _runs(hashes: np.ndarray, size: int, forward: np.ndarray, back: np.ndarray) -> np.ndarray:
    """A hash of every `size` consecutive words."""
    total = np.append(np.uint64(0), np.cumsum(hashes * forward[:len(hashes)]))
    return mix((total[size:] - total[:-size]) * back[:len(hashes) - size + 1])


def _cut(rows: pa.RecordBatch) -> pa.RecordBatch:
    """A block of texts as one row."""
    raw, offsets = text_bytes(rows.column("text"))
    size = pc.if_else(rows.column("text").is_valid(), pa.array(np.diff(offsets)), pa.scalar(None, pa.int64()))
    about = pa.StructArray.from_arrays([rows.column("doc"), rows.column("copy"), size, rows.column("row")], ["doc", "copy", "size", "row"])
    return pa.RecordBatch.from_arrays([rows.column("number").slice(0, 1), pa.ListArray.from_arrays([0, len(about)], about),
                                       pa.array([packed(raw)], pa.binary())], ["block", "texts", "raw"])


class Block:
    """The windows of a block's texts: text, first word, hash (edge), and number and hash of the smallest gram (node)."""

    def __init__(self, texts: pa.StructArray, raw: bytes, span: int, seed: int):
        self.raw = zstandard.decompress(raw)
        self.ends = np.append(0, np.cumsum(texts.field("size").fill_null(0).to_numpy()))
        self.doc, self.copy = (texts.field(name).to_numpy() for name in ("doc", "copy"))
        hashes, first = word_hashes(np.frombuffer(self.raw, np.uint8), self.ends, codes=mix(BYTE_CODES * np.uint64(seed)))
        if len(hashes) < span:
            self.text = self.start = self.gram = np.zeros(0, np.int64)
            self.edge = self.node = np.zeros(0, np.uint64)
        else:
            forward, back = powers(len(hashes)), powers(len(hashes), STEP_BACK)
            edges, grams = _runs(hashes, span, forward, back), _runs(hashes, min(GRAM, span), forward, back)
            lowest = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
            width, window = 1, span - min(GRAM, span) + 1
            while 2 * width <= window:
                lowest = np.minimum(lowest[:-width], lowest[width:])
                width *= 2
            if width < window:
                lowest = np.minimum(lowest[:len(edges)], lowest[window - width:window - width + len(edges)])
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            inside = np.flatnonzero(owner[:len(edges)] == owner[span - 1:])
            self.text, self.edge = owner[inside], edges[inside]
            self.start = inside - first[self.text]
            self.gram = (lowest[inside] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
            self.node = grams[self.gram]
        self.place = self.copy[self.text].astype(np.int64) << PLACE_BITS | self.start

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct nodes, and at how many places each lies."""
        return np.unique(self.node[np.append(True, self.gram[1:] != self.gram[:-1])[:len(self.gram)]], return_counts=True)

    def candidates(self, again: np.ndarray) -> np.ndarray:
        """The windows whose node occurs again, sorted by hash, the earliest of equal ones first."""
        near = np.flatnonzero(again[np.searchsorted(self.nodes()[0], self.node)]) if len(again) else np.zeros(0, np.int64)
        return near[np.lexsort((self.place[near], self.doc[self.text[near]], self.edge[near]))]


def _new(values: np.ndarray) -> np.ndarray:
    """Where a sorted array has a new value."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def _send_nodes(batches, span: int, seed: int, parts: int):
    for batch in batches:
        for number, texts, raw in zip(*(batch.column(c) for c in ("block", "texts", "raw"))):
            nodes, n = Block(texts.values, raw.as_py(), span, seed).nodes()
            yield to_parts(number.as_py(), 1, parts, nodes, n=n)


def _find_repeated(rows: pa.Table) -> pa.Table:
    """For all nodes of a part, whether they lie at several places of the corpus."""
    keys, n = gathered(rows, n=np.int64)
    _, place = np.unique(keys, return_inverse=True)
    return to_blocks(rows, again=np.bincount(place, weights=n)[place] > 1)


def _block(rows: pa.Table, span: int, seed: int) -> Block:
    return Block(rows.column("texts").combine_chunks().flatten(), rows.column("raw")[0].as_py(), span, seed)


def _send_edges(rows: pa.Table, nodes: pa.Table, span: int, seed: int, parts: int) -> pa.Table:
    """Where each window that may be a repeat first starts in a block."""
    block = _block(rows, span, seed)
    found = block.candidates(answered(nodes, "again", bool, 1))
    found = found[_new(block.edge[found])]
    return pa.Table.from_batches([to_parts(rows.column("block")[0].as_py(), 2, parts, block.edge[found],
                                           doc=block.doc[block.text[found]], place=block.place[found])])


def _find_sources(rows: pa.Table) -> pa.Table:
    """For all windows of a part, the document and place where they start first."""
    keys, doc, place = gathered(rows, doc=np.int64, place=np.int64)
    order = np.lexsort((place, doc, keys))
    new = _new(keys[order])
    source = np.zeros(len(keys), np.int64)
    source[order] = order[new][np.cumsum(new) - 1]
    return to_blocks(rows, doc=doc[source], place=place[source])


def _without(text: bytes, parts: list[tuple[int, int]]) -> tuple[int, int, str]:
    words = text.split()
    if not parts:
        return len(words), 0, b" ".join(words).decode()
    kept = np.ones(len(words), bool)
    for start, stop in parts:
        kept[start:stop] = False
    return len(words), int(len(words) - kept.sum()), b" ".join(compress(words, kept.tolist())).decode()


def _take_out(rows: pa.Table, answers: pa.Table, span: int, seed: int, as_is: bool) -> pa.Table:
    """A block's texts without the passages that start earlier, and for each such passage its source and words."""
    block = _block(rows, span, seed)
    found = block.candidates(answered(answers, "again", bool, 1))
    which = np.cumsum(_new(block.edge[found])) - 1
    doc, place = (answered(answers, name, np.int64, 2)[which] for name in ("doc", "place"))
    repeat = (doc != block.doc[block.text[found]]) | (place != block.place[found])
    at, doc, place = found[repeat], doc[repeat], place[repeat]
    order = np.argsort(at)
    at, doc, place = at[order], doc[order], place[order]
    goes_on = (np.diff(at) == 1) & (np.diff(block.text[at]) == 0) & (np.diff(doc) == 0) & (np.diff(place) == 1)
    head = np.flatnonzero(np.append(True, ~goes_on)[:len(at)])
    length = np.diff(np.append(head, len(at))) + span - 1
    paths: dict[int, list[tuple]] = {}
    for text, start, n, source, first in zip(*(a.tolist() for a in (block.text[at[head]], block.start[at[head]], length, doc[head], place[head]))):
        paths.setdefault(text, []).append((start, start + n, source, first))
    about, out, claims = rows.column("texts").combine_chunks().flatten(), [], []
    for text, known in enumerate(about.field("size").is_valid().to_pylist()):
        whole, parts = block.raw[block.ends[text]:block.ends[text + 1]], paths.get(text, [])
        n_words, n_removed, kept = _without(whole, [p[:2] for p in parts])
        out.append((n_words, n_removed, kept if n_removed or not as_is else whole.decode() if known else None))
        words, sources = whole.split() if parts else [], {}
        for start, stop, source, first in parts:
            sources.setdefault((source, first >> PLACE_BITS), set()).add((first & (1 << PLACE_BITS) - 1, b" ".join(words[start:stop])))
        claims.append([{"doc": source, "copy": copy, "passages": [{"start": start, "words": words} for start, words in passages]}
                       for (source, copy), passages in sources.items()])
    n_words, n_removed, kept = zip(*out)
    passages = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.binary())]))
    claim = pa.struct([("doc", pa.int64()), ("copy", pa.int64()), ("passages", passages)])
    return pa.table({"doc": about.field("doc"), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                     "kept": pa.array(kept, pa.string()), "row": about.field("row"), "claims": pa.array(claims, pa.list_(claim))})


def _other_words(batches):
    """Where passages start whose words are not at their source."""
    for batch in batches:
        wrong = []
        for source, passages in zip(batch.column("text"), batch.column("passages")):
            there = source.as_py().encode().split()
            for passage in passages.as_py():
                words = passage["words"].split()
                if there[passage["start"]:passage["start"] + len(words)] != words:
                    wrong.append(passage["start"])
        yield pa.RecordBatch.from_arrays([pa.array(wrong, pa.int64())], ["start"])


def remove_repeats(docs: DataFrame, span: int = 20, text: str = "text", key: str = "doc_id",
                   carry: tuple[str, ...] = (), as_is: bool = False) -> DataFrame:
    """`key`, n_words, n_removed and kept (the words left, joined by single spaces) of each row of `docs`.

    If `carry` names columns, `row` holds them. With `as_is`, a text that loses nothing
    is kept as it was, white space and null included.

    A word goes if one of the windows of `span` words around it also starts
    earlier: in a row with a smaller key, or earlier in the same text. `key` holds
    integers; rows without one come last. Texts of equal key are ordered by a hash
    of the text, and repeated rows count as one text, so that each stays whole.
    Null and empty texts have no words.
    """
    spark, work = docs.sparkSession, new_folder(docs.sparkSession, "repeats")
    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(LAST_KEY)).alias("doc"),
                       F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFFFF)).alias("copy"), F.col(text).alias("text"),
                       F.struct(F.lit(0).alias("_"), *carry).alias("row"), F.monotonically_increasing_id().alias("number"))
    about = StructType().add("doc", "long").add("copy", "long").add("size", "long").add(rows.schema["row"])

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    with without_old_shuffles(spark):
        blocks = stored(map_texts(rows, "text", _cut, StructType().add("block", "long").add("texts", ArrayType(about)).add("raw", "binary")), "blocks")
        size = blocks.agg(F.sum(F.aggregate("texts", F.lit(0).cast("bigint"), lambda n, t: n + F.coalesce(t["size"], F.lit(0))))).first()[0] or 0
        # A word and the space after it take six bytes or so.
        parts = size // (6 * exchange.PART_ENTRIES) + 1
        for seed in SEEDS:
            asked = blocks.mapInArrow(lambda batches: _send_nodes(batches, span, seed, parts), sent("n"))
            nodes = stored(asked.groupBy("part").applyInArrow(_find_repeated, "`order` int, part bigint, block bigint, again binary"), f"nodes-{seed}")
            asked = blocks.groupBy("block").cogroup(nodes.groupBy("block")).applyInArrow(
                lambda rows, nodes: _send_edges(rows, nodes, span, seed, parts), sent("doc", "place"))
            edges = stored(asked.groupBy("part").applyInArrow(_find_sources, "`order` int, part bigint, block bigint, doc binary, place binary"), f"edges-{seed}")
            answers = nodes.unionByName(edges, allowMissingColumns=True)
            schema = StructType.fromDDL("doc bigint, n_words bigint, n_removed bigint, kept string, claims array<struct<doc: bigint, copy: bigint, passages: array<struct<start: bigint, words: binary>>>>")
            schema.add(blocks.schema["texts"].dataType.elementType["row"])
            left = stored(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
                lambda rows, answers: _take_out(rows, answers, span, seed, as_is), schema), f"left-{seed}")
            claims = left.select(F.explode("claims").alias("c")).select("c.*")
            for name in ("nodes", "edges"):
                remove_folder(spark, f"{work}/{name}-{seed}")
            there = claims.join(rows.select("doc", "copy", "text"), ["doc", "copy"]).select("text", "passages")
            if there.mapInArrow(_other_words, "start bigint").isEmpty():
                break
        else:
            raise RuntimeError("different words had the same hashes with every seed")
    remove_folder(spark, f"{work}/blocks")
    return left.select(F.nullif("doc", F.lit(LAST_KEY)).cast(docs.schema[key].dataType).alias(key),
                       "n_words", "n_removed", "kept", *(["row"] if carry else []))
