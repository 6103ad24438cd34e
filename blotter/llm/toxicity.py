"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct n-grams of its bytes (A-Z in lower case),
hashed to a fixed number of slots. Each slot is scaled by how much likelier it
is in toxic than in other texts; a logistic regression on the scaled features
then weighs them. Slots that tell the classes apart too little weigh nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import map_texts, text_bytes
from blotter.session import cut_lineage

SLOT_BITS = 20
GRAMS = (4, 5)
SMOOTHING = 1.0
LEAST_RATIO = 0.7
LEAST_TEXTS = 4
ROUNDS = 150
PENALTY = 1.0
PACE = 0.01


def gram_slots(column: pa.Array, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) of the distinct n-grams of each text, in order; with `keep`, of those slots only."""
    raw, offsets = text_bytes(column)
    raw = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw).astype(np.uint64)
    found = []
    for size in GRAMS:
        if len(raw) < size:
            continue
        code = raw[:len(raw) - size + 1].copy()
        for i in range(1, size):
            code |= raw[i:len(raw) - size + 1 + i] << np.uint64(8 * i)
        code = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at = np.flatnonzero(keep[code]) if keep is not None else np.arange(len(code))
        owner = np.searchsorted(offsets, at, side="right") - 1
        within = at + size <= offsets[owner + 1]
        found.append(np.unique(owner[within] << SLOT_BITS | code[at[within]]))
    both = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return both >> SLOT_BITS, both & ((1 << SLOT_BITS) - 1)


def fit(labels: np.ndarray, owner: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of each slot and the bias, from labelled texts' distinct slots; all zero without both classes."""
    slots = 1 << SLOT_BITS
    if not len(labels) or labels.min() == labels.max():
        return np.zeros(slots, np.float32), float(len(labels) > 0 and (20 if labels[0] else -20))
    toxic = labels[owner] == 1
    counts = [np.bincount(slot[mask], minlength=slots) for mask in (toxic, ~toxic)]
    p, q = (c + SMOOTHING for c in counts)
    ratio = np.log(p / p.sum()) - np.log(q / q.sum())
    ratio[(np.abs(ratio) < LEAST_RATIO) | (counts[0] + counts[1] < LEAST_TEXTS)] = 0
    used = (ratio != 0)[slot]
    ids, column = np.unique(slot[used], return_inverse=True)
    owner, scale = owner[used], ratio[ids]
    value, size = scale[column], len(labels)
    at = np.append(np.zeros(len(ids)), np.log(labels.mean() / (1 - labels.mean())))
    mean, spread = np.zeros(len(at)), np.zeros(len(at))
    for step in range(1, ROUNDS + 1):
        margin = np.bincount(owner, weights=value * at[column], minlength=size) + at[-1]
        error = (1 / (1 + np.exp(-margin)) - labels) / size
        slope = np.append(np.bincount(column, weights=value * error[owner], minlength=len(ids)), error.sum())
        slope[:-1] += PENALTY / size * at[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        at -= PACE * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-12)
    weight, bias = at[:-1], at[-1]
    out = np.zeros(slots, np.float32)
    out[ids] = weight * scale
    return out, float(bias)


def train(labelled: DataFrame, most: int, text: str = "text", label: str = "label") -> tuple[np.ndarray, float]:
    """Fit the classifier on at most `most` labelled texts (0 or 1); rows without a label are left out.

    Tasks make the features and one task fits the model, whose size is fixed. The
    caller draws the sample: `labelled` should hold about `most` rows. Without
    rows of both classes every score is at the end of the one class, or 0.5.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("int").alias("label"),
                                                           F.col(text).alias("text"))

    def features(block: pa.RecordBatch) -> pa.RecordBatch:
        owner, slot = gram_slots(block.column("text"))
        ends = np.searchsorted(owner, np.arange(block.num_rows + 1)).astype(np.int32)
        slots = pa.ListArray.from_arrays(ends, pa.array(slot.astype(np.int32)))
        return pa.RecordBatch.from_arrays([block.column("label"), slots], ["label", "slots"])

    def learn(batches):
        labels, sizes, slots = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for batch in batches:
            batch = batch.slice(0, most - sum(map(len, labels)))
            labels.append(batch.column("label").to_numpy())
            sizes.append(np.diff(batch.column("slots").offsets.to_numpy()))
            slots.append(batch.column("slots").flatten().to_numpy())
        owner = np.repeat(np.arange(sum(map(len, sizes)), dtype=np.int32), np.concatenate(sizes))
        found = np.concatenate(slots)
        del slots
        weights, bias = fit(np.concatenate(labels), owner, found)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [bias]})

    sample = cut_lineage(map_texts(rows, "text", features, "label int, slots array<int>"))
    model = sample.coalesce(1).mapInArrow(learn, "weights binary, bias double").first()
    if model is None:
        return np.zeros(1 << SLOT_BITS, np.float32), 0.0
    return np.frombuffer(bytes(model["weights"]), np.float32), model["bias"]


def score(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", key: str = "doc_id") -> DataFrame:
    """`key` and score (0 to 1, higher: likelier toxic) of each row; texts without n-grams get the bias alone."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    weights, bias = model
    keep = weights != 0

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        owner, slot = gram_slots(block.column("text"), keep)
        margin = np.bincount(owner, weights=weights[slot], minlength=block.num_rows) + bias
        return pa.RecordBatch.from_arrays([block.column("key"), pa.array(1 / (1 + np.exp(-margin)))], ["key", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    return map_texts(rows, "text", run, f"key {kind}, score double").withColumnRenamed("key", key)
