"""Counting byte-level BPE tokens by merging many words at once.

Texts are cut into words by the vocabulary's split pattern. New words of a
block lie behind one another in flat numpy arrays; every round finds each
word's lowest-ranked pair and merges it in all words together, until no word
has a pair left. What survives is the number of tokens. No token ids are made.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import map_texts, pieces

SPACE = r"\p{White_Space}"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                      rf"|{SPACE}+(?!\P{{White_Space}})|{SPACE}+")
NO_PAIR = np.int64(1) << 40
REMEMBERED_WORDS = 1_000_000


@lru_cache(maxsize=2)
def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class MergeTable:
    """A vocabulary's merges as sorted pair codes with their rank and result."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.base = max(vocab.values()) + 1
        codes = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(codes, kind="stable")
        self.codes, self.ranks = codes[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.bytes = np.array([vocab[letter] for letter in byte_letters()], np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", []) if t["special"]]
        self.counts: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = left * self.base + right
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.ranks[at], NO_PAIR)


def surviving_symbols(words: list[bytes], table: MergeTable) -> np.ndarray:
    """Number of symbols that each word (not empty) keeps when no merge applies any more."""
    sizes = np.array([len(w) for w in words], np.int64)
    symbols = table.bytes[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.ones(len(words), np.int64)
    ranks = np.full(len(symbols), NO_PAIR)
    if len(symbols) > 1:
        ranks[:-1] = np.where(owner[:-1] == owner[1:], table.rank(symbols[:-1], symbols[1:]), NO_PAIR)
    while len(symbols):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        lengths = np.diff(np.append(starts, len(owner)))
        lowest = np.minimum.reduceat(ranks, starts)
        done = lowest == NO_PAIR
        if done.any():
            left[owner[starts[done]]] = lengths[done]
            alive = np.repeat(~done, lengths)
            symbols, owner, ranks = symbols[alive], owner[alive], ranks[alive]
            lowest, lengths = lowest[~done], lengths[~done]
            if not len(symbols):
                break
        chosen = ranks == np.repeat(lowest, lengths)
        # In a run of one repeated symbol the pairs overlap: every second one merges, from the left.
        index = np.arange(len(chosen))
        run_start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), index, 0))
        chosen &= (index - run_start) % 2 == 0
        symbols[chosen] = table.merged[ranks[chosen]]
        kept = ~np.append(False, chosen[:-1])
        changed = chosen[kept]
        symbols, owner, ranks = symbols[kept], owner[kept], ranks[kept]
        again = np.flatnonzero(changed | np.append(changed[1:], False))
        nxt = np.minimum(again + 1, len(symbols) - 1)
        ranks[again] = np.where((nxt > again) & (owner[again] == owner[nxt]),
                                table.rank(symbols[again], symbols[nxt]), NO_PAIR)
    return left


@lru_cache(maxsize=2)
def _table(path: str) -> MergeTable:
    return MergeTable(path)


def _learn(strings: list[str], table: MergeTable) -> None:
    """Add the token counts of new strings, each the sum over the words it is cut into."""
    known = table.counts
    new = [w for w in strings if w not in known]
    cut = [WORDS.findall(w) for w in new]
    words = list({w for parts in cut for w in parts if w not in known})
    if words:
        known.update(zip(words, surviving_symbols([w.encode() for w in words], table).tolist()))
    known.update((w, sum(map(known.__getitem__, parts))) for w, parts in zip(new, cut) if len(parts) != 1)


def count_block(texts: pa.Array, table: MergeTable) -> np.ndarray:
    """Tokens of each text; each special token's string inside a text is one token.

    A space starts a new word unless white space or the text's end follows, so
    most texts are cut at their spaces and equal pieces are looked up once.
    """
    texts = pc.fill_null(texts, "")
    if len(table.counts) > REMEMBERED_WORDS:
        table.counts.clear()
    numbers, distinct, offsets = pieces(texts)
    firsts = [distinct[i] for i in numbers[offsets[:-1]]]
    spaced = [" " + piece for piece in distinct]
    _learn(spaced + firsts, table)
    known = table.counts
    each = np.fromiter(map(known.__getitem__, spaced), np.int64, len(spaced))[numbers]
    each[offsets[:-1]] = [known[w] for w in firsts]
    counts = np.add.reduceat(each, offsets[:-1]) if len(texts) else np.zeros(0, np.int64)
    special = "|".join(map(re.escape, table.special))
    whole = pc.match_substring_regex(texts, r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)" + (special and "|" + special))
    for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
        parts = re.split(special, texts[i].as_py()) if special else [texts[i].as_py()]
        words = [w for part in parts for w in WORDS.findall(part)]
        _learn(words, table)
        counts[i] = len(parts) - 1 + sum(map(known.__getitem__, words))
    return counts


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`key` and n_tokens of each row of `docs`, by the byte-level BPE vocabulary file `tokenizer`.

    Null and empty texts have no tokens. Repeated rows and null keys stay; other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.octet_length(text).alias("n_bytes"))

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        counts = count_block(block.column("text"), _table(tokenizer))
        size = block.column("n_bytes").fill_null(0).cast(pa.int64())
        return pa.RecordBatch.from_arrays([block.column("key"), size, pa.array(counts, pa.int64())],
                                          ["key", "n_bytes", "n_tokens"])

    kind = rows.schema["key"].dataType.simpleString()
    out = map_texts(rows, "text", run, f"key {kind}, n_bytes bigint, n_tokens bigint")
    return out.withColumnRenamed("key", key)
