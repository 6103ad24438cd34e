"""Column expressions shared by every layer.

All are built from Spark's own functions, so they stay inside whole-stage
code generation and never leave the JVM. They are written to be safe under
ANSI mode: bad input becomes NULL instead of raising.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.config import DOWNTOWN_BOX, DOWNTOWN_POINT, EARTH_RADIUS_KM, NO_DISTANCE_KM, Box

# The two timestamp layouts a source writes: US 12-hour and ISO without zone.
TIMESTAMP_FORMATS = ("MM/dd/yyyy hh:mm:ss a", "yyyy-MM-dd'T'HH:mm:ss")

# A cheap shape test per layout (1-based position, character) so that text in
# the other layout is not handed to a parser that would fail on it.
_FORMAT_SHAPES = {"MM/dd/yyyy hh:mm:ss a": (3, "/"), "yyyy-MM-dd'T'HH:mm:ss": (11, "T")}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, formats=TIMESTAMP_FORMATS) -> Column:
    """Wall-clock timestamp (no zone) from text in any of `formats`.

    The zoned parser only guards: it tells whether the text parses, without
    raising; the zone-free parser then reads the wall clock, so a daylight
    saving gap does not move the time. Impossible days give NULL.
    """
    c = col(c)
    parsed = []
    for f in formats:
        ok = F.try_to_timestamp(c, F.lit(f)).isNotNull()
        if f in _FORMAT_SHAPES:
            pos, char = _FORMAT_SHAPES[f]
            ok = (F.substring(c, pos, 1) == char) & ok
        parsed.append(F.when(ok, F.to_timestamp_ntz(c, F.lit(f))))
    return F.coalesce(*parsed)


def text_to_int(c) -> Column:
    """Integer from text such as `7`, ` 7 ` or `7.0`, truncated; NULL when unreadable."""
    return F.trim(col(c)).try_cast("double").try_cast("int")


def text_to_double(c) -> Column:
    return F.trim(col(c)).try_cast("double")


def flag_code(c) -> Column:
    """1, 0 or NULL from a text flag: `1`/`true` (any case) or `0`/`false`."""
    t = F.lower(F.trim(col(c)))
    return (F.when(t.isin("1", "true"), F.lit(1))
            .when(t.isin("0", "false"), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def flag_true(c) -> Column:
    """True only for a text flag `1` or `true` (any case); NULL reads as false."""
    return F.coalesce(flag_code(c) == 1, F.lit(False))


def hours_between_midnight(date_col, ts_col, cap: int = 8760) -> Column:
    """Whole hours from midnight of `date_col` to `ts_col`, clamped to 0..cap.

    NULL when the timestamp is unknown (clamping must not turn it into a bound).
    """
    ts = col(ts_col)
    h = F.timestamp_diff("HOUR", col(date_col).cast("timestamp_ntz"), ts)
    return F.when(ts.isNotNull(), F.least(F.greatest(h, F.lit(0)), F.lit(cap))).cast("int")


def surrogate_key(*parts) -> Column:
    """Stable 64-bit key from natural-key columns.

    xxhash64 skips NULL inputs, so each part is preceded by its null test:
    ('a', NULL) and (NULL, 'a') hash differently.
    """
    args = []
    for p in parts:
        p = col(p)
        args.extend([p.isNull(), p])
    return F.xxhash64(*args)


def key_or_null(*parts) -> Column:
    """surrogate_key, or NULL when any part is NULL (a foreign key that cannot resolve)."""
    cols = [col(p) for p in parts]
    any_null = cols[0].isNull()
    for c in cols[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, surrogate_key(*cols))


def _arc_km(lat, lon, p_lat, p_lon, p_cos, radius_km: float) -> Column:
    a = F.pow(F.sin((lat - p_lat) / 2), 2) + p_cos * F.cos(lat) * F.pow(F.sin((lon - p_lon) / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def distance_km(lat_a, lon_a, lat_b, lon_b, radius_km=EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two positions; NULL when a coordinate is."""
    p_lat = F.radians(col(lat_b))
    return _arc_km(F.radians(col(lat_a)), F.radians(col(lon_a)), p_lat, F.radians(col(lon_b)), F.cos(p_lat), radius_km)


def haversine_km(lat, lon, point=DOWNTOWN_POINT, radius_km=EARTH_RADIUS_KM,
                 missing=NO_DISTANCE_KM) -> Column:
    """Great-circle distance in km to `point`; `missing` when a coordinate is NULL."""
    lat, lon = col(lat), col(lon)
    p_lat, p_lon = math.radians(point[0]), math.radians(point[1])
    d = _arc_km(F.radians(lat), F.radians(lon), F.lit(p_lat), F.lit(p_lon), F.lit(math.cos(p_lat)), radius_km)
    return F.when(lat.isNull() | lon.isNull(), F.lit(missing)).otherwise(d)


def in_box(lat, lon, box: Box = DOWNTOWN_BOX) -> Column:
    """Inside an inclusive box; false when a coordinate is NULL."""
    lat, lon = col(lat), col(lon)
    inside = lat.between(box.min_lat, box.max_lat) & lon.between(box.min_lon, box.max_lon)
    return F.coalesce(inside, F.lit(False))


def point_wkt(lat, lon) -> Column:
    """`POINT (lon lat)` text with the doubles' shortest text; NULL without coordinates."""
    lat, lon = col(lat), col(lon)
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.concat(F.lit("POINT ("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")")))


def point_struct(lat, lon, srid: int = 4326) -> Column:
    """Point as struct<lon, lat, srid>; NULL without coordinates."""
    lat, lon = col(lat), col(lon)
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.struct(lon.alias("lon"), lat.alias("lat"), F.lit(srid).alias("srid")))


def wkt_to_point(wkt, srid: int = 4326) -> Column:
    """Back from `POINT (lon lat)` text to struct<lon, lat, srid>."""
    pattern = r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"
    w = col(wkt)
    lon = F.regexp_extract(w, pattern, 1).try_cast("double")
    lat = F.regexp_extract(w, pattern, 2).try_cast("double")
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.struct(lon.alias("lon"), lat.alias("lat"), F.lit(srid).alias("srid")))


DEC = "decimal(38,12)"


def _dec(c) -> Column:
    return col(c).cast(DEC)


def pct(part, whole, scale: int = 1, half_even: bool = False, null_as_zero: bool = False) -> Column:
    """100 × part ÷ whole in exact decimal arithmetic, rounded to `scale` digits.

    Halves go away from zero (SQL ROUND) unless `half_even`. NULL when the
    whole is 0, or 0 with `null_as_zero`. Returned as double.
    """
    ratio = F.try_divide(_dec(part) * F.lit(100), _dec(whole))
    rounded = F.bround(ratio, scale) if half_even else F.round(ratio, scale)
    out = rounded.cast("double")
    return F.coalesce(out, F.lit(0.0)) if null_as_zero else out


def ratio(part, whole) -> Column:
    """Unrounded 100 × part ÷ whole as double; NULL when the whole is 0."""
    return F.try_divide(col(part).cast("double") * F.lit(100.0), col(whole).cast("double"))


def round_half_up(c, scale: int) -> Column:
    return F.round(_dec(c), scale).cast("double")


def grid_size(zoom: int) -> Decimal:
    """Grid cell size in degrees for a map zoom: 0.05 halved per level above 8, at least 0.001."""
    size = Decimal("0.05") / (Decimal(2) ** max(0, zoom - 8))
    return max(Decimal("0.001"), size)


def grid_bucket(c, size: Decimal) -> Column:
    """Nearest multiple of `size` (halves away from zero), computed in decimal."""
    g = F.lit(size).cast("decimal(20,10)")
    return (F.round(col(c).try_cast("decimal(20,10)") / g, 0) * g).cast("double")


def cyclic(c, period: int, offset: int = 0) -> tuple[Column, Column]:
    """Sine and cosine of 2π(c − offset) ÷ period."""
    angle = F.lit(2 * math.pi) * (col(c) - F.lit(offset)) / F.lit(period)
    return F.sin(angle), F.cos(angle)


def title_case(c) -> Column:
    """Underscores become spaces; every run of letters starts upper case, rest lower.

    `HOTEL/MOTEL` gives `Hotel/Motel`, `NON-CRIMINAL` gives `Non-Criminal`.
    """
    text = F.lower(F.regexp_replace(col(c), "_", " "))
    return _upper_first_letters(text)


def _upper_first_letters(text: Column) -> Column:
    # Split into letter runs and the rest, capitalise each run, join back.
    parts = F.split(F.regexp_replace(text, r"(\p{L}+)", "\u0001$1\u0001"), "\u0001")
    caps = F.transform(parts, lambda p: F.when(p.rlike(r"^\p{L}"),
                                               F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, F.lit(2), F.length(p))))
                       .otherwise(p))
    return F.array_join(caps, "")


def normalised_label_key(c) -> Column:
    """Key for label lookup: underscores as spaces, upper case."""
    return F.upper(F.regexp_replace(col(c), "_", " "))


def geojson_point(lng, lat, properties: Column) -> Column:
    """GeoJSON Feature text with a Point geometry at [lng, lat]."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(col(lng).cast("double"), col(lat).cast("double")).alias("coordinates")).alias("geometry"),
        properties.alias("properties"),
    )
    return F.to_json(feature)


def simple_type_name(data_type) -> str:
    """Short Spark type name: bigint, int, string, boolean, date, double, timestamp, ..."""
    return data_type.simpleString()
