"""Corpus operators against plain Python versions, on small texts made up for the tests."""

import json
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from blotter.llm import (bpe_automaton, decontamination, exchange, katz, licences, quality_rules, repeats, simhash, token_counts,
                         toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
STORY = "the old mill by the river turned slowly while children threw stones at the wide grey water and laughed until dusk"
# Null, empty, blank, repeated, very long and non-Latin texts; a key twice with different texts; a row without key.
DOCS = [
    (1, STORY), (2, STORY), (2, STORY), (3, "Before. " + STORY + " After it all went quiet again"), (4, None), (5, ""),
    (6, " \t\n "), (7, "word"), (8, "élan vital ÉCOLE 漢字 the the the"), (9, "x " * 30_000), (10, "a b c a b c"),
    (11, STORY.upper()), (11, "another text under the same key"), (None, STORY), (12, "one\ntwo\none\n\none"),
]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(k, t, "a", 1.0) for k, t in DOCS], "doc_id bigint, text string, words string, score double").withColumns(
        {name: F.lit(0) for name in ("key", "copy", "row", "k", "_k", "_copy", "component_id", "n_words")})


def rows_of(frame, *columns):
    return sorted((tuple(row[c] for c in columns) for row in frame.collect()), key=str)


def test_passages_of_a_benchmark(spark, docs):
    items = [(1, STORY), (2, "the the the"), (3, None), (None, "a b c a"), (4, "turned slowly while"), (4, "turned slowly while")]
    windows = {}
    for item, text in items:
        words = ALNUM.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    want = []
    for key, text in DOCS:
        words, hit, found = ALNUM.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        want.append((key, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.contamination(docs, benchmark)
    assert rows_of(found, "doc_id", "n_words", "n_hit", "items") == sorted(want, key=str)
    clean = decontamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not hits for _, _, hits, _ in want)
    assert decontamination.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_simhash_groups(spark, docs):
    def fingerprint(text):
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = rows_of(simhash.near_duplicates(docs), "doc_id", "fingerprint", "component_id")
    assert Counter((k, f % (1 << 64)) for k, f, _ in got) == Counter((k, fingerprint(t)) for k, t in DOCS)
    group = {k: c for k, _, c in got if k not in (None, 11)}
    assert group[1] == group[2] == 1 and group[4] == group[5] == group[6] == 4 and group[7] == 7
    left = simhash.one_of_each(docs)
    assert left.columns == docs.columns and left.where("text is null or trim(text) = ''").count() <= 1


@pytest.mark.parametrize("compared", [simhash.COMPARED, 50])
def test_stars_in_blocks(compared, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED", compared)
    # A chain whose ends differ in twelve bits, and one value apart from it.
    chain = np.array([(1 << 3 * i) - 1 for i in range(5)] + [-1 << 20], np.int64)
    members, roots = simhash._stars(np.repeat(chain, 2), 3)
    assert members.tolist() == [7, 63, 511, 4095] and set(roots.tolist()) == {0}


@pytest.mark.parametrize("group", [1000, 4])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "GROUP", group)
    values = sorted({(37 << 40) ^ (1 << a) ^ (1 << b) for a in range(0, 60, 9) for b in range(a, 60, 9)} | {5, 7, -1, -2, 1 << 50})
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) % (1 << 64)).bit_count() <= 3:
                root[find(a)] = find(b)
    want = Counter(map(find, values))
    from blotter.llm.components import connected
    links = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    got = Counter(row["component"] for row in connected(links, "a", "b").collect())
    assert sorted(got.values()) == sorted(n for n in want.values() if n > 1)


def test_quality_counts(docs):
    want = []
    for key, text in DOCS:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        want.append((key, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside)))
    judged = quality_rules.judge(docs)
    assert rows_of(judged, "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words") == sorted(want, key=str)
    kept = quality_rules.accepted(docs, {"n_words": (20, None), "repeated_word_share": (None, 0.5)})
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] or 0 for row in kept.collect()) == [0, 1, 2, 2, 3, 11]


def test_stop_words_are_asked_only_where_a_list_exists(spark):
    # A made-up text of Russian-looking words without any stop word of the lists.
    text = " ".join(f"слово{chr(0x430 + i % 32)}{chr(0x430 + i // 32)}" for i in range(60))
    rows = spark.createDataFrame([(1, text, "ru"), (2, text, "en"), (3, text, None), (4, text, "de-AT")],
                                 "doc_id int, text string, lang string")
    failed = {row["doc_id"]: row["failed"] for row in quality_rules.judge(rows).collect()}
    assert failed == {1: [], 2: ["stop_word_share"], 3: [], 4: ["stop_word_share"]}
    assert sorted(row["doc_id"] for row in quality_rules.accepted(rows).collect()) == [1, 3]


@pytest.mark.parametrize("span, seeds", [(3, repeats.SEEDS), (20, repeats.SEEDS), (20, (0, 1))])
def test_passages_seen_earlier_are_removed(docs, monkeypatch, span, seeds):
    # With 0 all words have the same hash, so that windows of different words meet.
    monkeypatch.setattr(repeats, "SEEDS", seeds)
    first, texts = {}, [(k is None, k or 0, t, WORD.findall(t or "")) for k, t in DOCS if k != 11]
    for late, key, _, words in texts:
        for i in range(len(words) - span + 1):
            window = tuple(words[i:i + span])
            first[window] = min(first.get(window, (True, 1 << 60, 0)), (late, key, i))
    want = []
    for late, key, _, words in texts:
        gone = {i + j for i in range(len(words) - span + 1) if first[tuple(words[i:i + span])] < (late, key, i) for j in range(span)}
        want.append((None if late else key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = repeats.remove_repeats(docs.where("doc_id is null or doc_id != 11"), span)
    assert rows_of(got, "doc_id", "n_words", "n_removed", "kept") == sorted(want, key=str)


@pytest.mark.parametrize("entries", [exchange.PART_ENTRIES, 3])
def test_katz_scores_and_probabilities(spark, docs, monkeypatch, entries):
    monkeypatch.setattr(exchange, "PART_ENTRIES", entries)
    learnt = [["<", *WORD.findall(lower(t)), ">"] for k, t in DOCS if k != 8]
    words, pairs = Counter(w for t in learnt for w in t[1:]), Counter(p for t in learnt for p in zip(t, t[1:]))
    contexts, total = Counter(w for t in learnt for w in t[:-1]), sum(words.values())

    def discounted(counts):
        factors = katz.discounts(Counter(counts.values()))
        return {k: n * (factors[n] if n <= katz.DISCOUNTED else 1.0) for k, n in counts.items()}

    single, double = discounted(words), discounted(pairs)
    mass = sum(single.values()) / total
    unknown = max(1 - mass, 1 / (total + 1))
    single = {w: n / total * (1 - unknown) / mass for w, n in single.items()}

    def log(before, word):
        if (before, word) in double:
            return math.log10(double[before, word] / (contexts[before] + 1))
        after = [p for p in double if p[0] == before]
        spent = sum(double[p] for p in after) / (contexts[before] + 1)
        backoff = (1 - spent) / max(1 - sum(single[p[1]] for p in after), unknown)
        return math.log10(backoff * single.get(word, unknown))

    # What may follow a context: every word seen anywhere, and all others together.
    for context in contexts:
        assert abs(sum(10 ** log(context, word) for word in [*single, None]) - 1) < 1e-9
    want = []
    for key, text in DOCS:
        tokens = ["<", *WORD.findall(lower(text)), ">"]
        times = Counter(zip(tokens, tokens[1:]))
        base = sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in tokens[1:])
        want.append((key, len(tokens) - 1, sum(w in words for w in tokens[1:]), round(base, 4), round(sum(n * log(*p) for p, n in times.items()), 4)))
    scores, model = katz.score(docs, F.coalesce(F.col("doc_id"), F.lit(0)) != 8)
    scores = scores.withColumns({c: F.round(c, 4) for c in ("base_score", "score")})
    assert (model.tokens, model.types) == (total, len(words))
    assert rows_of(scores, "doc_id", "n_tokens", "n_known", "base_score", "score") == sorted(want, key=str)


def test_katz_without_rows_to_learn_from(docs):
    assert katz.score(docs, F.lit(False))[0].where("n_known = 0 and score <= 0").count() == len(DOCS)
    assert katz.score(docs.limit(0), F.lit(True))[0].count() == 0


def test_toxic_texts_are_told_apart(spark):
    # Invented labelled texts: the made-up insult "grobblewit" marks the toxic ones.
    plain = "a quiet note about gardens number {} and the weather"
    texts = [(i, plain.format(i) + (" you grobblewit" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id int, text string, label int")
    model = toxicity.train(rows.where("doc_id < 300"), 300)
    scored = toxicity.score(rows.where("doc_id >= 300"), model).collect()
    assert all((row["score"] >= 0.5) == (row["doc_id"] % 4 == 0) for row in scored)
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "x")], "doc_id int, text string")
    assert all(0 <= row["score"] <= 1 for row in toxicity.score(odd, model).collect())
    assert toxicity.score(odd, toxicity.train(rows.limit(0), 10)).count() == 3


def test_licences(spark, docs):
    found = spark.createDataFrame([(1, "Story.\nReleased under the MIT license\nEnd."), (1, "Released under the MIT License."),
                                   (2, "licensed under cc by-nc 4.0"), (3, "the licensed premises")], "doc_id int, text string")
    got = rows_of(licences.find_licences(found, licences.templates(spark)), "doc_id", "licence", "dice")
    assert got == [(1, "MIT", 1.0), (2, "CC-BY-NC-4.0", 1.0)]
    assert licences.find_licences(docs, licences.templates(spark)).count() == 0


def test_licences_inside_longer_texts(spark):
    # Made-up documents around public licence wordings.
    mit = next(text for licence, text in licences.TEMPLATES if licence == "MIT" and len(text) > 500)
    parts = mit.replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    found = spark.createDataFrame([
        (1, f"{STORY}\n\nCopyright (c) 2020 Somebody\n\n{parts}\n\n{STORY}"),
        (2, "This project is released under the MIT License."),
        (3, f"{STORY}. This work is licensed under the GNU General Public License, version 3. {STORY}"),
        (4, STORY), (None, "It is licensed under CC BY 4.0. Enjoy.")], "doc_id int, text string")
    got = rows_of(licences.find_licences(found, licences.templates(spark)), "doc_id", "licence", "dice")
    assert got == [(1, "MIT", 1.0), (2, "MIT", 1.0), (3, "GPL-3.0", 1.0), (None, "CC-BY-4.0", 1.0)]


def test_common_licences_in_full(spark):
    full = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    longest = {name: max((text for licence, text in licences.TEMPLATES if licence == name), key=len) for name in full}
    # Made-up documents: each licence between two copies of a story.
    found = spark.createDataFrame([(name, f"{STORY}\n{text}\n{STORY}") for name, text in longest.items()], "doc_id string, text string")
    got = {(row["doc_id"], row["licence"]) for row in licences.find_licences(found, licences.templates(spark)).collect()}
    assert {(name, name) for name in full} <= got
    assert not {("BSD-3-Clause", "BSD-2-Clause"), ("GPL-3.0", "GPL-2.0"), ("GPL-2.0", "GPL-3.0")} & got


@pytest.fixture(scope="module")
def vocabularies(tmp_path_factory):
    """Two small vocabularies made up for the tests: byte-level, and lower-case with word ends."""
    letters = token_counts.byte_letters()
    folder, files = tmp_path_factory.mktemp("vocabularies"), []
    for end in ("", "</w>"):
        merges = [("t", "h"), ("th", "e" + end), ("a", "a"), ("aa", "a" + end), ("aa", "aa"), ("i", "n"), ("in", "g" + end)]
        vocab = [*letters, *(x + end for x in letters if end), *dict.fromkeys(a + b for a, b in merges)]
        spec = {
            "version": "1.0", "truncation": None, "padding": None, "normalizer": None, "post_processor": None, "decoder": None,
            "added_tokens": [{"id": len(vocab), "content": "<|end|>", "single_word": False, "lstrip": False, "rstrip": False,
                              "normalized": False, "special": True}],
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
            "model": {"type": "BPE", "vocab": {v: i for i, v in enumerate(vocab)}, "merges": [list(m) for m in merges],
                      "end_of_word_suffix": end or None}}
        if end:
            spec["normalizer"] = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Lowercase"}]}
            pattern = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            spec["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [
                {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
        files.append(folder / f"v{len(files)}.json")
        files[-1].write_text(json.dumps(spec))
    return [str(f) for f in files]


TRICKY = [(i, t) for i, t in enumerate([
    None, "", " ", "the  thing", "aaaaaaaaa aaaa aaa", "a\n\n the\t\x1c ing ", "The<|end|>the <|end|", "Σ ΑΣ İ é ́x 漢字", "aa" * 3000])]


def test_tokens_as_the_tokenizers_library_has_them(spark, vocabularies):
    from tokenizers import Tokenizer
    rows = spark.createDataFrame(TRICKY, "doc_id int, text string")
    plain, ended = (Tokenizer.from_file(f) for f in vocabularies)
    want = {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in TRICKY}
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(rows, vocabularies[0]).collect()} == want
    for row in bpe_automaton.encode_decode(rows, vocabularies[1]).collect():
        ids = ended.encode(TRICKY[row["doc_id"]][1] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == ended.decode(ids, skip_special_tokens=False)


def test_tables_without_rows(docs, vocabularies):
    none = docs.limit(0)
    results = [simhash.near_duplicates(none), simhash.one_of_each(none), quality_rules.accepted(none),
               repeats.remove_repeats(none), token_counts.count_tokens(none, vocabularies[0]),
               bpe_automaton.encode_decode(none, vocabularies[1])]
    assert [result.count() for result in results] == [0] * len(results)
