"""Each corpus operator applied to a whole table of a folder, with its production settings.

Every function takes a session and the folder of the input tables and returns
one row per document or page, with digests in place of texts and id lists.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import katz
from blotter.llm.bpe_automaton import encode_decode
from blotter.llm.clustering import cluster, scaled
from blotter.llm.decontamination import contamination
from blotter.llm.licences import find_licences, templates
from blotter.llm.prefix_trie import prefix_trie
from blotter.llm.quality_rules import judge
from blotter.llm.repeats import remove_repeats
from blotter.llm.simhash import near_duplicates
from blotter.llm.token_counts import count_tokens
from blotter.llm.toxicity import score, train
from blotter.llm.url_reputation import judge_urls, poor_page
from blotter.llm.warc import base32_sha1, normalise, read_records, write_stream_archives
from blotter.session import cut_lineage, new_folder

CONTEXT_TOKENS = 1024
LABELLED_TEXTS = 10_000
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _part(key: str, parts: int) -> Column:
    """A row's part, from 0 to `parts` - 1, by the checksum of its key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of the benchmark, and in which items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), span=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        _digest(F.array_join("items", ",")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles and its group of near-duplicates."""
    found = near_duplicates(table(spark, folder, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from archives whose records are indexed one by one.

    Revisits get size and digest of the payload from the record that they refer to.
    """
    work = new_folder(spark, "warc")
    write_stream_archives(table(spark, folder, "pages"), f"{work}/streams")
    records = read_records(normalise(spark, f"{work}/streams", work), work)

    def page(name: str) -> Column:
        return F.nullif(F.split_part(F.col(name), F.lit(":"), F.lit(3)), F.lit("")).cast("bigint")

    records = cut_lineage(records.select("record", "kind", "refers_to", F.length("payload").cast("bigint").alias("size"),
                                         base32_sha1(F.col("payload")).alias("digest")))
    stored = records.where("kind = 'response'")
    held = stored.groupBy(F.col("record").alias("refers_to")).agg(F.first("size").alias("held_size"),
                                                                  F.first("digest").alias("held_digest"))
    revisits = records.where("kind = 'revisit'").join(held, "refers_to")
    return stored.select(page("record").alias("page_id"), F.col("size").alias("payload_bytes"),
                         F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"),
                         F.lit(None).cast("bigint").alias("refers_to")).union(
        revisits.select(page("record"), "held_size", "held_digest", "kind", page("refers_to")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by a Katz model and by a plain unigram model.

    One document in seven is held out from what the models learn.
    """
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(_part("doc_id", 7) == 2, F.lit(False))
    scores, model = katz.score(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_decode(table(spark, folder, "documents"), path)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        _digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                        _digest(F.col("decoded")).alias("decoded_sha256"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, and which documents they keep."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (F.col("kept") & ~base_failed).alias("kept"), "failed")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; one document in five is held out from the labels learnt from.

    The classifier learns from at most LABELLED_TEXTS labelled documents, drawn by a hash of their id.
    """
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(_part("doc_id", 5) != 0).groupBy("doc_id").agg(
        F.max("toxic").alias("label")).where("label is not null")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
    model = train(docs.join(F.broadcast(sample), "doc_id").select("label", "text"), LABELLED_TEXTS)
    held_out = F.coalesce(_part("doc_id", 5) == 0, F.lit(False))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in twenty-word windows seen earlier, and a digest of the other words."""
    left = remove_repeats(table(spark, folder, "documents"), span=20)
    return left.select("doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one context window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(table(spark, folder, "documents"), path)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states or quotes, with the Dice coefficient of the closest wording."""
    return find_licences(table(spark, folder, "documents"), templates(spark), threshold=0.8)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs are allowed: by the fixed rules, else by how many of the host's pages hold little text."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES, poor_page(F.col("html")))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster after five rounds of k-means with 40 centroids, and how tight the clusters are.

    The first centroids are the vectors whose ids have the smallest hashes.
    """
    vectors = scaled(table(spark, folder, "embeddings"), "vec_id", "embedding", size=64, scale=256)
    order = F.sha2(F.concat(F.lit("2:"), F.col("key").cast("string")).cast("binary"), 256)
    first = vectors.where("key is not null").orderBy(order, "v").limit(40).select("v").collect()
    found = cluster(spark, vectors, [row["v"] for row in first], rounds=5)
    rows = cut_lineage(found.vectors)
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    whole = sum(row["cluster_inertia"] for row in inertia)
    about = spark.createDataFrame([(r["cluster"], r["cluster_inertia"], whole, digests[r["cluster"]]) for r in inertia],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return rows.withColumnRenamed("key", "vec_id").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of conversations that each take their first turns from another one of their five."""
    conv = F.col("conv_id")
    return prefix_trie(table(spark, folder, "conversations"), base=conv - conv % 5,
                       head=F.crc32(conv.cast("string").cast("binary")) % 9, longest_head=8)
