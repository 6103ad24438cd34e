"""Prefix trie over conversations that are rebuilt from the head of one and the rest of another.

A sequence of turns has the fingerprint sum(t[i] * STEP**i) modulo 2**64, where t
is a turn's hash. Two sequences joined have the fingerprint of the first plus the
second's times a power of STEP. So the fingerprint of every prefix of a rebuilt
conversation follows from running totals over the stored turns; no rebuilt text is
ever put together. Conversations with the same fingerprint at a depth share a node.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.joins import join_counted
from blotter.llm.running import power, running
from blotter.session import cut_lineage

STEP = 0x9FB21C651E98DF25
INVERSE = pow(STEP, -1, 1 << 64)


def _turns(talks: DataFrame, seed: int) -> DataFrame:
    """conv_id, turn, hash, size in bytes and first letters of each turn; null roles and texts count as empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return talks.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        F.xxhash64(F.lit(seed), F.octet_length(role), role, text).alias("hash"))


def _one_text_each(turns: DataFrame) -> bool:
    """Whether all turns of the same hash have the same role and text, compared in full where a hash repeats."""
    repeated = turns.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    said = F.struct("role", "text")
    texts = join_counted(turns, repeated, "hash", "left_semi").groupBy("hash").agg(F.min(said).alias("a"), F.max(said).alias("b"))
    return texts.where("a != b").isEmpty()


def _own_prefixes(steps: DataFrame) -> DataFrame:
    """Depth, fingerprint and parent's fingerprint of each turn in its rebuilt conversation."""
    def run(batches):
        for batch in batches:
            col = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
            whole = {n: col[n].astype(np.int64).view(np.uint64) for n in ("hash", "total", "head", "skipped")}
            depth = col["position"] - col["own_head"] + col["cut"]
            shift = np.where(col["cut"] >= col["own_head"], power(np.uint64(STEP), np.maximum(col["cut"] - col["own_head"], 0)),
                             power(np.uint64(INVERSE), np.maximum(col["own_head"] - col["cut"], 0)))
            with np.errstate(over="ignore"):
                prints = whole["head"] + shift * (whole["total"] - whole["skipped"])
                parents = prints - whole["hash"] * power(np.uint64(STEP), depth - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(depth), pa.array(prints.view(np.int64)), pa.array(parents.view(np.int64)),
                 batch.column("hash"), batch.column("size")], ["conv_id", "depth", "print", "parent", "hash", "size"])
    return steps.mapInArrow(run, "conv_id bigint, depth bigint, print bigint, parent bigint, hash bigint, size bigint")


def rebuilt_prefixes(turns: DataFrame, base: Column, head: Column, longest_head: int) -> tuple[DataFrame, DataFrame]:
    """All prefixes of all rebuilt conversations, one row each (depth 0 included), and each conversation's length.

    Conversation c has the first `head` turns of conversation `base` (all if it is
    shorter, none if there is no such conversation), then its own after its first `head`.
    """
    first = F.when(F.col("position") <= longest_head, F.struct("position", "total", "hash", "size"))
    convs = cut_lineage(turns.groupBy("conv_id").agg(F.max("position").alias("n"), F.sort_array(F.collect_list(first)).alias("first")))
    bases = convs.select(F.col("conv_id").alias("base"), F.col("first").alias("base_first"))
    plans = convs.select("conv_id", "n", "first", base.alias("base"), head.cast("bigint").alias("own_head")).join(bases, "base", "left")
    cut = F.least("own_head", F.coalesce(F.size("base_first"), F.lit(0))).cast("int")
    total_at = lambda steps, at: F.when(at > 0, F.element_at(steps, at)["total"]).otherwise(F.lit(0))
    own = F.least("own_head", "n").cast("int")
    plans = cut_lineage(plans.select(
        "conv_id", "n", "own_head", cut.cast("bigint").alias("cut"), total_at(F.col("base_first"), cut).alias("head"),
        total_at(F.col("first"), own).alias("skipped"), F.when(cut > 0, F.slice("base_first", 1, cut)).alias("heads")))
    own_rows = turns.join(plans.select("conv_id", "own_head", "cut", "head", "skipped"), "conv_id").where("position > own_head")
    heads = plans.select("conv_id", "heads", F.explode("heads").alias("h"))
    before = total_at(F.col("heads"), (F.col("h.position") - 1).cast("int"))
    prefixes = _own_prefixes(own_rows).union(
        heads.select("conv_id", "h.position", "h.total", before, "h.hash", "h.size")).union(
        plans.select("conv_id", *[F.lit(0).cast("bigint")] * 5))
    lengths = plans.select("conv_id", (F.col("cut") + F.greatest(F.col("n") - F.col("own_head"), F.lit(0))).alias("depth"))
    return prefixes, lengths


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined conversation ids in ascending order, read one by one as sorted."""
    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for rep, depth, conv in zip(*(batch.column(c).to_pylist() for c in ("rep", "depth", "conv_id"))):
                if node != (rep, depth):
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (rep, depth), hashlib.sha256(str(conv).encode())
                else:
                    digest.update(b",%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                             ["rep", "depth", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], ["rep", "depth", "ends_sha256"])
    return ends.repartition("rep", "depth").sortWithinPartitions("rep", "depth", "conv_id").mapInArrow(
        run, "rep bigint, depth bigint, ends_sha256 string")


def prefix_trie(talks: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations.

    `talks` has conv_id, turn, role and text; other columns are not read. Turns
    stand in the order of their number, null first; under one number, by role and
    the text's first letters. Repeated rows are turns of their own. Rows without
    conv_id belong to no conversation. `base` and `head` are read from conv_id (see
    `rebuilt_prefixes`); `head` is at most `longest_head`.

    A node's name is the smallest conversation that starts with it (conv_id) with
    its depth. Turn hashes are compared with the stored texts, and members of a node
    with each other; if two different ones ever meet, all is hashed anew with
    another seed. An empty table has no nodes.
    """
    known = talks.where("conv_id is not null")
    for seed in count():
        turns = _turns(known, seed)
        if not _one_text_each(turns):
            continue
        narrow = cut_lineage(turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", F.substring("text", 1, 32).alias("letters"),
                                          "hash", F.octet_length("text").cast("bigint").alias("size")))
        turns = running(narrow, "conv_id", ["turn", "role", "letters", "hash"], "hash", STEP).drop("turn", "role", "letters")
        prefixes, lengths = rebuilt_prefixes(turns, base, head, longest_head)
        prefixes = cut_lineage(prefixes)
        last = F.struct("parent", "hash")
        nodes = cut_lineage(prefixes.groupBy("depth", "print").agg(
            F.min("conv_id").alias("rep"), F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("size"),
            F.min(last).alias("last"), F.max(last).alias("other")))
        if nodes.where("last != other").isEmpty():
            break
    nodes = nodes.select("depth", "print", "rep", "n_convs", F.col("last.parent").alias("parent"),
                         ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(below, ["depth", "print"], "left").fillna(0, ["n_children"])
    # What a conversation's own nodes save, from each of them on: a node belongs to its smallest conversation.
    nodes = running(nodes, "rep", ["depth"], "saved").withColumnRenamed("total", "saved_above")
    nodes = cut_lineage(nodes.withColumn("saved_above", F.col("saved_above") - F.col("saved")))
    owners = nodes.groupBy("rep").agg(F.sum("saved").alias("own_saved"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    under = prefixes.join(owners.withColumnRenamed("rep", "conv_id"), "conv_id").groupBy("depth", "print").agg(
        F.sum("own_saved").alias("member_saved"), F.sum("leaf").alias("n_leaves"))
    ends = prefixes.join(lengths, ["conv_id", "depth"]).join(nodes.select("depth", "print", "rep"), ["depth", "print"])
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("rep").alias("parent_conv_id"))
    found = nodes.join(under, ["depth", "print"]).join(parents, ["depth", "parent"], "left").join(
        _digests(ends.select("rep", "depth", "conv_id")), ["rep", "depth"], "left")
    return found.select(
        F.col("rep").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("member_saved") - F.col("saved_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
