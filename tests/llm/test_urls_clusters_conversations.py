"""URL verdicts, clusters and conversation prefixes against plain Python versions, on rows made up for the tests."""

import hashlib
import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import queries
from blotter.llm.clustering import cluster, scaled
from blotter.llm.running import running
from blotter.llm.url_reputation import host_and_path, host_reputation, judge_urls, matching_rule, registered_domain


def save(frame, folder, name):
    frame.write.parquet(f"{folder}/{name}.parquet")


URLS = [
    "http://a.example.com/en/1?x=/fr/", "https://www.Example.COM/en/1#top", "http://example.com/EN/1", "http://com/x", "http://notcom/x",
    "http://a.net/es/", "http://b.a.net/fr/2", "http://a.net/de/", "http://a.com", "http://a.com?x", "no url", "", None,
    "://", "http:///path", "http://user@x.co.uk:80/y", "https://élan.example.org/ü?", "http://10.0.0.1/a", "http://a.com/://b.net/es/",
    "http://a.net/es/", "x" * 100_000, "http://evil.example.org/en/\n2",
]


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fit = [(len(text), text, verdict) for verdict, text in queries.URL_RULES
           if (host == text.split("/")[0] or host.endswith("." + text.split("/")[0])) and path.startswith(text[text.index("/"):])]
    return (host, path, *(max(fit)[1:] if fit else (None, None)))


def test_rules_for_urls(spark):
    urls = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], "id int, url string")
    host, path = host_and_path(F.col("url"))
    found = urls.select("id", host, path, *matching_rule(host, path, queries.URL_RULES)).orderBy("id").collect()
    assert [tuple(r)[1:] for r in found] == [plain_verdict(u) for u in URLS]


def test_domains(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "example.com": ("example.com", "com"), "com": ("com", "com"), "": ("", ""),
             "me@www.x.co.uk:80": ("x.co.uk", "co.uk"), "10.0.0.1:80": ("10.0.0.1", ""), "[::1]": ("[::1]", ""), "a.org.": ("a.org", "org")}
    frame = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r[0]: (r[1], r[2]) for r in frame.select("host", *registered_domain(F.col("host"))).collect()} == hosts


def test_reputation_of_hosts(spark):
    counts = {"good.a.com": (200, 4), "bad.a.com": (200, 190), "once.a.com": (1, 1), "b.org": (50, 2), "c.org": (50, 3), "none.a.com": (0, 0)}
    rows = [(h, i < bad) for h, (n, bad) in counts.items() for i in range(n)] + [("none.a.com", None)]
    found = {r["host"]: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert {h: (r["n"], r["bad"]) for h, r in found.items()} == counts
    assert found["bad.a.com"]["bad_at_least"] > 0.85 and found["good.a.com"]["bad_share"] < 0.1
    # One bad page isn't proof, and a host without pages is expected to be like its domain.
    assert found["once.a.com"]["bad_at_least"] < 0.5 < found["once.a.com"]["bad_share"]
    assert math.isclose(found["none.a.com"]["bad_share"], 0.48, abs_tol=0.05)
    assert host_reputation(spark.createDataFrame([], "host string, bad boolean")).count() == 0


def test_verdicts_without_a_rule(spark):
    rows = [(i, f"http://{'bad' if i % 2 else 'fine'}.org/{i}", bool(i % 2), "x") for i in range(400)] + [(None, None, None, "x"), (1, "http://a.net/es/", False, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, bad boolean, host string")
    found = judge_urls(pages, queries.URL_RULES, F.col("bad"))
    verdicts = {(r["host"], r["verdict"]) for r in found.collect()}
    assert verdicts == {("bad.org", "block"), ("fine.org", "allow"), ("a.net", "block"), ("", "allow")}
    assert found.count() == len(rows) and judge_urls(pages.limit(0), queries.URL_RULES, F.col("bad")).count() == 0


def test_running_totals_of_a_key_in_many_tasks(spark):
    rows = [(7, i, i * i - 50) for i in range(5000)] + [(k, i, k) for k in (1, 2, 9) for i in range(3)]
    frame = spark.createDataFrame(rows, "k bigint, i bigint, v bigint").repartition(5)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = running(frame, "k", ["i"], "v", step=3).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    want, totals = {}, defaultdict(int)
    for k, i, v in sorted(rows):
        totals[k] = (totals[k] + v * pow(3, i, 1 << 64)) % (1 << 64)
        want[k, i] = (i + 1, totals[k])
    assert {(r["k"], r["i"]): (r["position"], r["total"] % (1 << 64)) for r in found} == want


def plain_clusters(vectors, centroids, rounds):
    x, c = np.array(vectors, np.int64), np.array(centroids, np.int64)
    for number in range(rounds + 1):
        apart = ((x[:, None, :] - c[None]) ** 2).sum(2)
        own = apart.argmin(1)
        if number < rounds:
            c = np.array([x[own == i].sum(0) // max((own == i).sum(), 1) if (own == i).any() else c[i] for i in range(len(c))])
    return own, apart.min(1), c


@pytest.mark.parametrize("k", [1, 2, 7])
def test_clusters_equal_full_scans(spark, k):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.integers(-60, 60, (6000, 8)), np.repeat(rng.integers(-9, 9, (1, 8)), 3000, 0)]).tolist()
    first = vectors[:k - 1] + vectors[:1]  # the last centroid repeats the first one
    frame = spark.createDataFrame(list(enumerate(vectors)), "key bigint, v array<int>")
    found = cluster(spark, frame, first, rounds=5)
    own, distance, centroids = plain_clusters(vectors, first, 5)
    assert sorted(map(tuple, found.vectors.collect())) == list(zip(range(len(vectors)), own.tolist(), distance.tolist()))
    assert (found.centroids == centroids).all()


def test_vectors_that_count(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, None), (3, []), (4, [1.0]), (5, [1.0, None]), (6, [nan, 1.0]), (7, [1.0, inf]), (None, [1.0, 1e30]), (1, [0.5, -0.001])]
    found = scaled(spark.createDataFrame(rows, "id bigint, e array<double>"), "id", "e", 2, 256).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, [128, -1]), (1, [128, -1]), (None, [256, 1 << 20])], key=str)


def plain_trie(rows):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    built = {}
    for c, own in talks.items():
        h = zlib.crc32(str(c).encode()) % 9
        built[c] = tuple(talks.get(c - c % 5, [])[:h] + own[h:])
    members = defaultdict(list)
    for c, turns in sorted(built.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    sha = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return sorted((c[0], len(n), members[n[:-1]][0] if n else None, len(c), children[n], leaves[n], saved[n],
                   sha([i for i in c if len(built[i]) == len(n)])) for n, c in members.items())


def test_prefixes_of_conversations(spark, scratch):
    # Made-up chat turns: copies, shared beginnings, missing bases, null fields, repeated rows and turn numbers, one long talk.
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"{'hello' if t < 3 else c % 3} {t}") for c in range(40) for t in range(c % 11)]
    rows += [(50, None, None, None), (50, 1, "user", None), (50, 1, "user", "b"), (50, 1, "user", "a"), (50, 1, "user", "a"), (53, 0, "", "é")]
    rows += [(c, t, "user", str(t)) for c in (60, 61, 65) for t in range(700)] + [(None, 1, "user", "lost")]
    save(spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, hash int"), scratch, "conversations")
    found = queries.conversation_prefixes(spark, scratch)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_trie(rows)


def test_empty_tables(spark, scratch):
    save(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"), scratch, "conversations")
    save(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), scratch, "embeddings")
    save(spark.createDataFrame([], "page_id bigint, url string, html string"), scratch, "pages")
    for query in (queries.conversation_prefixes, queries.embedding_clusters, queries.url_verdicts):
        assert query(spark, scratch).collect() == []
