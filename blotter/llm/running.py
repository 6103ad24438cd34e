"""Running totals along a sorted key, also where one key's rows fill many tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import cut_lineage


def power(base: np.uint64, exponents: np.ndarray) -> np.ndarray:
    """`base` to each exponent (0 or more), modulo 2**64."""
    out, square, left = np.ones(len(exponents), np.uint64), np.uint64(base), np.array(exponents, np.uint64)
    with np.errstate(over="ignore"):
        while left.any():
            out = np.where(left & np.uint64(1), out * square, out)
            square, left = square * square, left >> np.uint64(1)
    return out


def running(rows: DataFrame, key: str, order: list, value: str, step: int = 1) -> DataFrame:
    """`rows` (all integers, `key` and `value` not null) with `position` and `total` along `order` within each key.

    Positions count from 1. The total is the sum of value * step**(position - 1) up
    to and with the row, modulo 2**64 and read as a signed number. Rows are dealt
    out by ranges of key and order, so that a key may fill any number of tasks; each
    task totals its own part, and a part that continues a key of the task before
    adds what stood there. Only one row per task goes through the driver.
    """
    ranged = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    step = np.uint64(step)
    names = [*rows.columns, "position", "total", "part", "last"]

    def in_task(batches):
        part, held, n, total = TaskContext.get().partitionId(), None, 0, np.uint64(0)
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if waiting is not None:
                yield waiting
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            index = np.arange(len(keys))
            start = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), index, 0))
            goes_on = (start == 0) & (keys[0] == held)
            position = index - start + np.where(goes_on, n, 0)
            with np.errstate(over="ignore"):
                weighted = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) * power(step, position)
                sums = np.cumsum(weighted, dtype=np.uint64)
                sums = sums - (sums - weighted)[start] + np.where(goes_on, total, np.uint64(0))
            held, n, total = keys[-1], int(position[-1]) + 1, sums[-1]
            columns = [*batch.columns, pa.array(position + 1), pa.array(sums.view(np.int64)),
                       pa.array(np.full(len(keys), part, np.int32)), pa.array(np.zeros(len(keys), bool))]
            waiting = pa.RecordBatch.from_arrays(columns, names)
        if waiting is not None:
            last = np.arange(waiting.num_rows) == waiting.num_rows - 1
            yield pa.RecordBatch.from_arrays([*waiting.columns[:-1], pa.array(last)], names)

    fields = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)
    totals = cut_lineage(ranged.mapInArrow(in_task, f"{fields}, position bigint, total bigint, part int, last boolean"))
    before, sofar = {}, (None, 0, 0)
    for row in totals.where("last").select("part", key, "position", "total").orderBy("part").collect():
        before[row["part"]] = sofar
        same = row[key] == sofar[0]
        n, total = (sofar[1], sofar[2]) if same else (0, 0)
        sofar = (row[key], n + row["position"], (total + pow(int(step), n, 1 << 64) * row["total"]) % (1 << 64))
    if not any(n for _, n, _ in before.values()):
        return totals.drop("part", "last")

    def across(batches):
        for batch in batches:
            held, n, total = before[batch.column("part")[0].as_py()] if batch.num_rows else (None, 0, 0)
            position, sums = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("position", "total"))
            goes_on = batch.column(key).to_numpy(zero_copy_only=False) == held
            with np.errstate(over="ignore"):
                longer = sums.view(np.uint64) * np.uint64(pow(int(step), n, 1 << 64)) + np.uint64(total)
            kept = [batch.column(c) for c in names[:-4]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.where(goes_on, position + n, position)),
                                              pa.array(np.where(goes_on, longer.view(np.int64), sums))], names[:-2])
    return totals.mapInArrow(across, f"{fields}, position bigint, total bigint")
