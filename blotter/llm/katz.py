"""A Katz backoff language model over words, learnt and applied by Spark.

Small counts of words and word pairs are discounted by Good-Turing; what a context
saves that way is spread over the words not seen after it, in proportion to their
own probability, so the probabilities after every context sum to one exactly.

Texts are cut into blocks. A block knows its distinct words and pairs, sends their
counts to the parts of two tables (dealt out by a hash of word or pair), and gets
the corpus' counts back in the same order. A word or pair is one entry a block,
however often it occurs, and a part holds a bounded number of entries, so frequent
ones do not gather in one task. Each pair is owned by one of its blocks, which adds
it to its context's weight; the weights come back to the blocks in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import exchange
from blotter.llm.exchange import answered, gathered, packed, sent, to_blocks, to_parts, unpacked
from blotter.llm.texts import STEP, map_texts, mix, text_bytes, word_hashes
from blotter.session import new_folder, remove_folder, without_old_shuffles

DISCOUNTED = 5
START, END = np.uint64(1), np.uint64(2)
COUNTS = "`order` int, part bigint, block bigint, n binary, owned binary, stats array<bigint>"
WEIGHTS = "`order` int, part bigint, block bigint, weights binary, needed binary"
# How many words or pairs occur once, twice and so on up to DISCOUNTED + 1 times; how many there are; their occurrences.
NO_STATS = [0] * (DISCOUNTED + 3)


def discounts(how_many: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to DISCOUNTED, from how many entries have each count.

    A factor is 1 where the counts of counts don't fall as they should (in small corpora).
    """
    n = [how_many.get(r, 0) for r in range(DISCOUNTED + 2)]
    factors = np.ones(DISCOUNTED + 1)
    top = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        if n[r] and top < 1:
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top)
            factors[r] = factor if 0 < factor < 1 else 1.0
    return factors


@dataclass(frozen=True)
class KatzModel:
    """Size of the corpus learnt from, the discounts of its words and pairs, and what words never seen share."""

    tokens: int
    types: int
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    unknown: float
    scale: float

    def word_probability(self, count: np.ndarray) -> np.ndarray:
        """Probability of words by their count; all unknown words together have `unknown`."""
        return np.where(count > 0, discounted(count, self.word_discounts) * self.scale, self.unknown)


def model_of(words: list[int], pairs: list[int]) -> KatzModel:
    """The model's figures from those of all words and pairs (see NO_STATS)."""
    factors, types, tokens = discounts(dict(enumerate(words[:-2], 1))), *words[-2:]
    saved = sum((1 - factors[r]) * r * words[r - 1] for r in range(1, DISCOUNTED + 1))
    unknown = max(saved / max(tokens, 1), 1 / (tokens + 1))
    return KatzModel(tokens, types, factors, discounts(dict(enumerate(pairs[:-2], 1))), unknown, (1 - unknown) / max(tokens - saved, 1))


def discounted(count: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts times their Good-Turing factors."""
    return count * np.where(count > DISCOUNTED, 1.0, factors[np.minimum(count, DISCOUNTED)])


def _cut(texts: pa.RecordBatch) -> pa.RecordBatch:
    """A block of texts as one row: its distinct words, and the number of each token's word in them."""
    words, first = word_hashes(*text_bytes(texts.column("text")), lower=True)
    words, token = np.unique(np.concatenate([[START], np.insert(words, first[1:], END)]), return_inverse=True)
    about = pa.StructArray.from_arrays([texts.column("key"), texts.column("learnt"), pa.array(np.diff(first) + 1)], ["key", "learnt", "n_tokens"])
    return pa.RecordBatch.from_arrays([
        texts.column("row").slice(0, 1), pa.ListArray.from_arrays([0, len(about)], about),
        pa.array([words.tobytes()], pa.binary()), pa.array([packed(token[1:].astype(np.int32))], pa.binary())], ["block", "texts", "words", "tokens"])


class Block:
    """The words, pairs and texts of one block. Words and pairs are in the order of their hashes."""

    def __init__(self, texts: pa.StructArray, words: bytes, tokens: bytes):
        self.words, self.token = np.frombuffer(words, np.uint64), unpacked(tokens, np.int32)
        self.n_tokens = texts.field("n_tokens").to_numpy()
        self.text = np.repeat(np.arange(len(texts)), self.n_tokens)
        self.learnt = texts.field("learnt").to_numpy(zero_copy_only=False)[self.text]
        before = np.append(np.int32(0), self.token[:-1])
        before[np.cumsum(self.n_tokens) - self.n_tokens] = np.searchsorted(self.words, START)
        self.pairs, first, self.pair = np.unique(mix(self.words[before] * STEP + self.words[self.token]), return_index=True, return_inverse=True)
        self.before, self.after = before[first], self.token[first]

    def contexts(self, n_words: np.ndarray) -> np.ndarray:
        """How often something follows each word: as often as it occurs; as many texts start as end."""
        total = n_words.copy()
        total[np.searchsorted(self.words, START)] = n_words[np.searchsorted(self.words, END)]
        return total


def _send_counts(batches, parts: int):
    """How often each block's words (order 1) and pairs (order 2) occur in the texts learnt from."""
    for number, block in _blocks(batches):
        for order, keys, found in ((1, block.words, block.token), (2, block.pairs, block.pair)):
            yield to_parts(number, order, parts, keys, n=np.bincount(found[block.learnt], minlength=len(keys)))


def _blocks(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield row["block"].as_py(), Block(row["texts"].values, row["words"].as_py(), row["tokens"].as_py())


def _add_counts(rows: pa.Table) -> pa.Table:
    """One part's counts over all blocks, for each block again; the first block with a word or pair owns it."""
    keys, count = gathered(rows, n=np.int64)
    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
    total = np.bincount(place, weights=count).astype(np.int64)
    owned = np.zeros(len(place), bool)
    owned[first] = True
    stats = [*np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1], np.count_nonzero(total), total.sum()]
    each = [stats if i == 0 else NO_STATS for i in range(rows.num_rows)]
    return to_blocks(rows, n=total[place], owned=owned).append_column("stats", pa.array(each, pa.list_(pa.int64())))


def _one_block(rows: pa.Table) -> Block:
    return next(_blocks(rows.combine_chunks().to_batches()))[1]


def _send_weights(rows: pa.Table, counts: pa.Table, model: KatzModel, parts: int) -> pa.Table:
    """What a block's own pairs take from their contexts, and of which contexts it needs the weight."""
    block = _one_block(rows)
    n_words, n_pairs = (answered(counts, "n", np.int64, order) for order in (1, 2))
    own = answered(counts, "owned", bool, 2) & (n_pairs > 0)
    before, size = block.before[own], len(block.words)
    # One event more than was seen after each context leaves something for words never seen there.
    spent = discounted(n_pairs[own], model.pair_discounts) / (block.contexts(n_words)[before] + 1)
    spent = np.bincount(before, weights=spent, minlength=size)
    lower = np.bincount(before, weights=model.word_probability(n_words[block.after[own]]), minlength=size)
    needed = _needed(block, n_pairs)
    some = (spent > 0) | needed
    return pa.Table.from_batches([to_parts(rows.column("block")[0].as_py(), 3, parts, block.words[some],
                                           spent=spent[some], lower=lower[some], needed=needed[some])])


def _needed(block: Block, n_pairs: np.ndarray) -> np.ndarray:
    """Which words stand before one that never followed them in the texts learnt from."""
    needed = np.zeros(len(block.words), bool)
    needed[block.before[n_pairs == 0]] = True
    return needed


def _add_weights(rows: pa.Table, unknown: float) -> pa.Table:
    """One part's backoff weights (log10) for each block; zero where the block doesn't need it."""
    keys, spent, lower, needed = gathered(rows, spent=np.float64, lower=np.float64, needed=bool)
    _, place = np.unique(keys, return_inverse=True)
    spent, lower = (np.bincount(place, weights=values) for values in (spent, lower))
    weight = np.log10((1 - spent) / np.maximum(1 - lower, unknown))
    return to_blocks(rows, weights=np.where(needed, weight[place], 0.0), needed=needed)


def _score_block(rows: pa.Table, answers: pa.Table, model: KatzModel) -> pa.Table:
    """The scores of a block's texts: each pair's own probability if it was seen, else its context's weight times the word's."""
    block = _one_block(rows)
    n_words, n_pairs = (answered(answers, "n", np.int64, order) for order in (1, 2))
    weight = np.zeros(len(block.words))
    weight[_needed(block, n_pairs)] = answered(answers, "weights", np.float64, 3)[answered(answers, "needed", bool, 3)]
    with np.errstate(divide="ignore"):
        seen = np.log10(discounted(n_pairs, model.pair_discounts)) - np.log10(block.contexts(n_words)[block.before] + 1.0)
    log = np.where(n_pairs > 0, seen, weight[block.before] + np.log10(model.word_probability(n_words[block.after])))
    n = n_words[block.token]
    add = lambda values: np.bincount(block.text, weights=values, minlength=len(block.n_tokens))
    texts = rows.column("texts").combine_chunks().flatten()
    return pa.table({"key": texts.field("key"), "n_tokens": block.n_tokens, "n_known": add(n > 0).astype(np.int64),
                     "base_score": add(np.log10(n + 1.0)) - block.n_tokens * np.log10(float(model.tokens + model.types + 1)),
                     "score": add(log[block.pair])})


def score(docs: DataFrame, learnt: Column, text: str = "text", key: str = "doc_id") -> tuple[DataFrame, KatzModel]:
    """`key`, n_tokens, n_known, base_score and score (log10 probabilities of the whole text) of each row, and the model.

    The model learns from the rows where `learnt` is true (A-Z count as a-z). The base
    is a unigram model with one added to every count. A null or empty text is its end
    alone. Repeated rows and null keys stay; no rows at all, or none to learn from, is
    fine. The tables of counts and weights lie in the shared folder until all texts
    are scored.
    """
    spark, work = docs.sparkSession, new_folder(docs.sparkSession, "ngrams")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt"),
                       F.monotonically_increasing_id().alias("row"))
    kind = rows.schema["key"].dataType.simpleString()

    def stored(rows: DataFrame, name: str, *by: str) -> DataFrame:
        rows.write.partitionBy(*by).parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    with without_old_shuffles(spark):
        blocks = stored(map_texts(rows, "text", _cut, f"block bigint, texts array<struct<key: {kind}, learnt: boolean, n_tokens: bigint>>, "
                                                      "words binary, tokens binary"), "blocks")
        tokens = blocks.agg(F.sum(F.aggregate("texts", F.lit(0).cast("bigint"), lambda n, t: n + t["n_tokens"]))).first()[0] or 0
        parts = tokens // exchange.PART_ENTRIES + 1
        asked = blocks.mapInArrow(lambda batches: _send_counts(batches, parts), sent("n"))
        counts = stored(asked.groupBy("order", "part").applyInArrow(_add_counts, COUNTS), "counts", "order")
        stats = {row[0]: row[1:] for row in counts.groupBy("order").agg(*[F.sum(F.col("stats")[i]) for i in range(len(NO_STATS))]).collect()}
        model = model_of(*(stats.get(order, NO_STATS) for order in (1, 2)))
        asked = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
            lambda rows, counts: _send_weights(rows, counts, model, parts), sent("spent", "lower", "needed"))
        weights = stored(asked.groupBy("part").applyInArrow(lambda rows: _add_weights(rows, model.unknown), WEIGHTS), "weights")
        answers = counts.drop("owned", "stats").unionByName(weights, allowMissingColumns=True)
        scores = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            lambda rows, answers: _score_block(rows, answers, model), f"key {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
        scores = stored(scores, "scores").withColumnRenamed("key", key)
    for name in ("blocks", "counts", "weights"):
        remove_folder(spark, f"{work}/{name}")
    return scores, model
