"""Incidents that follow another one close by and shortly before.

Comparing all pairs would grow with the square of a crowded place. Here the map is
cut into cells so small that any two positions in one are near enough, and time
into spans as long as the window. Whether an incident has a predecessor in its own
cell then follows from the first and last times of two spans. What is left is at
most the first incident of a cell in a while, so only few rows have to be compared
with the positions in the cells around them.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.config import EARTH_RADIUS_KM
from blotter.functions import distance_km, pct

DAY = 86_400_000_000
CELL = ("primary_type", "band", "slot")


class _Grid:
    """Cells in bands of equal latitude; no two positions in one are farther apart than `km`."""

    def __init__(self, km: float):
        self.reach = math.degrees(km / EARTH_RADIUS_KM) * 1.001
        self.height = self.reach * 0.998 / math.sqrt(2)

    def band(self, lat: Column) -> Column:
        return F.floor(lat / self.height)

    def _width(self, band: Column) -> Column:
        nearest = F.greatest(band * self.height, -(band + 1) * self.height, F.lit(0.0))
        return self.height / F.cos(F.radians(nearest))

    def slot(self, lon: Column, band: Column) -> Column:
        return F.floor(lon / self._width(band))

    def around(self, lat: Column, lon: Column) -> Column:
        """All cells that hold positions within reach, as an array of structs."""
        def in_band(band: Column) -> Column:
            farthest = F.greatest(F.abs(lat), F.abs(band * self.height), F.abs((band + 1) * self.height))
            reach = F.least(self.reach / F.greatest(F.cos(F.radians(farthest)), F.lit(1e-9)), F.lit(360.0))
            slots = F.sequence(self.slot(lon - reach, band), self.slot(lon + reach, band))
            return F.transform(slots, lambda slot: F.struct(band.alias("band"), slot.alias("slot")))
        return F.flatten(F.transform(F.sequence(self.band(lat - self.reach), self.band(lat + self.reach)), in_band))


def _edges(times: DataFrame, place: tuple[str, ...]) -> DataFrame:
    """Per place and span the smallest times of two ids each, apart for times of the span itself and of the one before.

    Two ids are enough: whichever incident asks, one of them is another one.
    """
    each = times.groupBy(*place, "span", "before", "id").agg(F.min("time").alias("time"))
    order = Window.partitionBy(*place, "span", "before").orderBy("time", "id")
    return each.withColumn("n", F.row_number().over(order)).where("n <= 2").drop("n")


def _precedes(edge: Callable[[str], Column], window: int) -> Column:
    """Whether an edge of the row's span shows another id before the row, at most `window` microseconds earlier."""
    in_time = F.when(edge("before"), -edge("time") >= F.col("at") - window).otherwise(edge("time") < F.col("at"))
    return (edge("id") != F.col("id")) & in_time


def _block(cell: Callable[[str], Column]) -> list[Column]:
    """The block of 8 by 8 cells that a cell lies in."""
    return [F.shiftright(cell(c), 3).alias(f"{c}s") for c in ("band", "slot")]


def _place_in_block(cell: Callable[[str], Column]) -> Column:
    """The cell's number in its block, from 0 to 63."""
    return (cell("band").bitwiseAND(7) * 8 + cell("slot").bitwiseAND(7)).cast("int")


def near_repeats(incidents: DataFrame, metres: float = 200, days: int = 14) -> DataFrame:
    """Per offense type: incidents, and those that another id of the type preceded near by and shortly before.

    Near is at most `metres` away, shortly at most `days` times 24 hours earlier and
    not at the same time. Each repeat counts once, however many came before it.
    Incidents without a type, id, time or position repeat nothing, but are counted.
    Positions on either side of the 180th meridian count as far apart.
    """
    if not metres > 0 or not days > 0:
        raise ValueError("metres and days must be positive")
    grid, window = _Grid(metres / 1000), days * DAY
    at = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("occurred_at"))
    rows = incidents.select("id", "primary_type", "latitude", "longitude", at.alias("at"))
    rows = rows.withColumns({"span": F.floor(F.col("at") / window), "band": grid.band(F.col("latitude"))})
    rows = rows.withColumn("slot", grid.slot(F.col("longitude"), F.col("band")))
    # All that is compared within a cell and span is dealt out once, by these.
    # Columns that can't be null spare the joins their tests for it, with which Spark wouldn't use a shuffle again.
    never_null = {c: F.coalesce(c, F.lit("" if c == "primary_type" else 0)) for c in rows.columns}
    known = rows.dropna().withColumns(never_null).repartition(*CELL, "span")
    # Times of the span before count from its end: they are negative, so that the last one is the smallest.
    both = F.inline(F.array(*[F.struct(F.lit(before).alias("before"), time.alias("time"))
                              for before, time in ((False, F.col("at")), (True, -F.col("at")))]))
    points = _edges(known.select("*", both), (*CELL, "latitude", "longitude"))
    points = points.withColumn("span", F.col("span") + F.col("before").cast("int")).repartition(*CELL, "span")
    cells = _edges(points, CELL).groupBy(*CELL, "span").agg(F.collect_list(F.struct("before", "time", "id")).alias("edges"))
    in_cell = F.exists("edges", lambda edge: _precedes(lambda c: edge[c], window))
    marked = known.join(cells, [*CELL, "span"], "left").withColumn("repeat", F.coalesce(in_cell, F.lit(False)))
    complete = reduce(and_, [F.col(c).isNotNull() for c in rows.columns])
    counts = rows.groupBy("primary_type").agg(F.count(F.lit(1)).alias("incidents"), F.count_if(complete).alias("known"))
    key = ("id", "primary_type", "latitude", "longitude", "at", "span")
    left = marked.where(~F.col("repeat")).groupBy(*key, "band", "slot").agg(F.count(F.lit(1)).alias("n")).drop("band", "slot")
    alone = left.groupBy("primary_type").agg(F.sum("n").alias("alone"))
    # Most cells around are empty. One number tells which of a block's 64 cells aren't, so rows are sent to those only.
    taken = cells.groupBy("primary_type", "span", *_block(F.col)).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _place_in_block(F.col))).alias("taken"))
    reached = grid.around(F.col("latitude"), F.col("longitude"))
    blocks = F.array_distinct(F.transform(reached, lambda cell: F.struct(*_block(lambda c: cell[c]))))
    near = left.select("*", F.inline_outer(blocks)).join(taken, ["primary_type", "span", "bands", "slots"])
    here = lambda cell: F.struct(*_block(lambda c: cell[c])) == F.struct("bands", "slots")
    is_taken = lambda cell: F.getbit("taken", _place_in_block(lambda c: cell[c])) == 1
    near = near.select(*key, "n", F.inline(F.filter(reached, lambda cell: here(cell) & is_taken(cell))))
    edges = points.withColumnsRenamed({"latitude": "lat", "longitude": "lon", "id": "edge_id"})
    apart = distance_km("latitude", "longitude", "lat", "lon")
    before = _precedes(lambda c: F.col("edge_id" if c == "id" else c), window)
    found = near.join(edges, [*CELL, "span"]).where(before & (apart <= metres / 1000)).select(*key, "n").distinct()
    around = found.groupBy("primary_type").agg(F.sum("n").alias("around"))
    repeats = (F.col("known") - F.coalesce("alone", F.lit(0)) + F.coalesce("around", F.lit(0))).alias("repeats")
    return counts.join(alone, "primary_type", "left").join(around, "primary_type", "left").select("primary_type", "incidents", repeats).withColumn(
        "repeat_pct", pct("repeats", "incidents"))
