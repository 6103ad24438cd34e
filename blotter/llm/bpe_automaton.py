"""BPE encoding and decoding with a deterministic automaton over tokens.

State: the last token written. Arc: a token that may follow it. At first any
symbol may follow any other. Each merge, in rank order, then adds one gadget:

* after its left part, the arc to its right part is cut, for that pair would
  have merged;
* the merged token gets the arcs that led to its left part and those that left
  its right part, as they are at that moment.

A word then has exactly one path that spells it, and that path is its
encoding. So the letters read so far have exactly one last token, and words are
read by a table: state and next letter give the next state, which names the last
token. A state knows as many of the latest letters as may begin a longer token, and
the last token at each of them. The whole table would be far larger than any text
needs, so an entry is worked out when it is first used, and kept. Decoding writes the
labels of the arcs again.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import map_texts, pieces
from blotter.llm.token_counts import byte_letters

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
NEVER = 1 << 60
LETTERS = byte_letters()
REMEMBERED_PIECES = 500_000
REMEMBERED_ARCS = 2_000_000
REMEMBERED_STATES = 500_000
# Added to the code of a word's last letter.
LAST = 0x10000


class State:
    """The latest letters that may begin a token, the last token before each of them and at the end, and the next states."""

    __slots__ = ("letters", "lasts", "next")

    def __init__(self, letters: str, lasts: tuple[int, ...]):
        self.letters, self.lasts, self.next = letters, lasts, {}


class TokenAutomaton:
    """Arcs between tokens, compiled from a vocabulary's merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = dict(model["vocab"])
        self.end = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t["special"]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.born: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair = self.vocab[left], self.vocab[right]
            token = self.vocab[left + right]
            self.cut.setdefault(pair, rank)
            if token not in self.born:
                self.born[token], self.parts[token] = rank, pair
        self.arcs: dict[tuple[int, int], bool] = {}
        self.spelled = {self._symbols(label): token for label, token in self.vocab.items() if self.reachable(token)}
        self.length = {token: len(symbols) for symbols, token in self.spelled.items()}
        self.beginnings = {symbols[:i] for symbols in self.spelled for i in range(len(symbols))}
        self._forget()
        self.paths: dict[str, tuple[int, ...]] = {}
        self.known: dict[str, bytes] = {}
        labels = [""] * (max([*self.vocab.values(), *self.special.values()]) + 1)
        for label, token in [*self.vocab.items(), *self.special.items()]:
            labels[token] = label
        self.labels = pa.array(labels)

    def follows(self, state: int, token: int) -> bool:
        """Whether the arc from `state` to `token` is there after all merges."""
        found = self.arcs.get((state, token))
        if found is None:
            if len(self.arcs) > REMEMBERED_ARCS:
                self.arcs.clear()
            found = self.arcs[state, token] = self._uncut(state, token, NEVER)
        return found

    def _uncut(self, left: int, right: int, before: int) -> bool:
        """Go back through the gadgets that copied this arc; none may have cut it first."""
        while True:
            if self.cut.get((left, right), NEVER) < before:
                return False
            born_left, born_right = self.born.get(left, -1), self.born.get(right, -1)
            if born_left < 0 and born_right < 0:
                return True
            if born_left > born_right:
                before, left = born_left, self.parts[left][1]
            else:
                # Of equal pairs the left one merges first, so this very merge may cut the arc.
                before, right = born_right + 1, self.parts[right][0]

    def reachable(self, token: int) -> bool:
        """Whether the token's own letters merge to it."""
        found = self.arcs.get((token, -1))
        if found is None:
            found = token not in self.parts
            if not found:
                left, right = self.parts[token]
                found = (self.reachable(left) and self.reachable(right)
                         and self._uncut(left, right, self.born[token]))
            self.arcs[token, -1] = found
        return found

    def _symbols(self, label: str) -> str:
        """A token's letters; the last letter of a word is a symbol of its own."""
        if not self.end or not label.endswith(self.end) or label == self.end:
            return label
        return self._ended(label.removesuffix(self.end))

    def _ended(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + LAST) if self.end else word

    def _forget(self) -> None:
        """Start the table anew, with nothing read and no token before it."""
        self.start = State("", (-1,))
        self.states = {("", (-1,)): self.start}

    def _fill(self, state: State, letter: str) -> State:
        """The entry of the table for a state and the letter after it."""
        letters = state.letters + letter
        token = next(t for i, before in enumerate(state.lasts) if (t := self.spelled.get(letters[i:])) is not None
                     and (before < 0 or self.follows(before, t)))
        keep = next(i for i in range(len(letters) + 1) if letters[i:] in self.beginnings)
        key = letters[keep:], (*state.lasts, token)[keep:]
        if key not in self.states:
            self.states[key] = State(*key)
        state.next[letter] = self.states[key]
        return self.states[key]

    def path(self, word: str) -> tuple[int, ...]:
        """The tokens on the one path that spells `word`, given in byte letters without the end mark."""
        if len(self.states) > REMEMBERED_STATES:
            self._forget()
        state, lasts = self.start, []
        for letter in self._ended(word):
            state = state.next.get(letter) or self._fill(state, letter)
            lasts.append(state.lasts[-1])
        tokens, at = [], len(lasts)
        while at:
            tokens.append(lasts[at - 1])
            at -= self.length[tokens[-1]]
        return tuple(reversed(tokens))

    def encode_piece(self, piece: str) -> bytes:
        """Token ids (as int32 bytes) of a piece of text: normalised, cut into words, each word's path."""
        if self.special and "<" in piece and any(s in piece for s in self.special):
            parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", piece)
            return b"".join(np.int32(self.special[p]).tobytes() if p in self.special else self.encode_piece(p)
                            for p in parts)
        # Letter by letter: a whole string's lower case would write a final sigma in another way.
        text = unicodedata.normalize("NFC", piece)
        text = text.lower() if "\u03a3" not in text else "".join(map(str.lower, text))
        tokens: list[int] = []
        for word in WORDS.findall(text):
            path = self.paths.get(word)
            if path is None:
                plain = word.isascii() and word.isprintable()
                path = self.paths[word] = self.path(word if plain else "".join(map(LETTERS.__getitem__, word.encode())))
            tokens += path
        return np.array(tokens, np.int32).tobytes()


@lru_cache(maxsize=2)
def _automaton(path: str) -> TokenAutomaton:
    return TokenAutomaton(path)


def encode(texts: pa.Array, automaton: TokenAutomaton) -> pa.ListArray:
    """Token ids of each text. White space only parts words, so equal pieces between spaces are encoded once."""
    known = automaton.known
    if len(known) > REMEMBERED_PIECES:
        known.clear()
        automaton.paths.clear()
    numbers, distinct, offsets = pieces(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "))
    for piece in distinct:
        if piece not in known:
            known[piece] = automaton.encode_piece(piece)
    codes = [known[piece] for piece in distinct]
    ends = np.append(0, np.cumsum(np.fromiter(map(len, codes), np.int64, len(codes)) // 4))
    table = pa.LargeListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(codes), np.int32)))
    each = table.take(pa.array(numbers))
    return pa.ListArray.from_arrays(each.offsets.take(pa.array(offsets)).cast(pa.int32()), each.flatten())


def decode(ids: pa.ListArray, automaton: TokenAutomaton) -> pa.Array:
    """The labels of each text's tokens, joined by single spaces."""
    labels = automaton.labels.take(ids.flatten())
    starts = pc.subtract(ids.offsets, ids.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(starts, labels), " ")


def encode_decode(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`key`, the token ids of each text, and the text decoded from those ids.

    `tokenizer` is a vocabulary file whose words end in a mark and which has no
    decoder of its own. Null and empty texts give an empty list and an empty text.
    Repeated rows and null keys stay; other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        automaton = _automaton(tokenizer)
        ids = encode(block.column("text"), automaton)
        return pa.RecordBatch.from_arrays(
            [block.column("key"), ids, decode(ids, automaton)],
            ["key", "ids", "decoded"])

    kind = rows.schema["key"].dataType.simpleString()
    return map_texts(rows, "text", run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)
