"""Default parameters and the dashboard slice.

Every operator takes these as arguments with defaults, so the library works
on any incident table, not only on the city the defaults describe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """An inclusive latitude/longitude rectangle in decimal degrees."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


# Valid city area: incidents outside it are dropped from silver.
CITY_BOX = Box(min_lat=41.644, max_lat=42.023, min_lon=-87.940, max_lon=-87.524)
# Downtown area used for the is_downtown flag of the location dimension.
DOWNTOWN_BOX = Box(min_lat=41.880, max_lat=41.895, min_lon=-87.635, max_lon=-87.618)
# Downtown reference point (latitude, longitude) and the sphere radius for distances.
DOWNTOWN_POINT = (41.8819, -87.6278)
EARTH_RADIUS_KM = 6371.0
# Distance reported for a location without coordinates.
NO_DISTANCE_KM = 999999.0

# Incident dates kept in silver; also the span of the hourly calendar.
DATE_SPAN = (dt.date(2019, 1, 1), dt.date(2025, 12, 31))

# Natural key of a silver incident row.
DEDUP_KEY = ("id", "case_number", "date", "primary_type", "latitude", "longitude")

# District numbers the validation accepts.
ALLOWED_DISTRICTS = tuple(range(1, 26))

# An extract with fewer records than this is refused at ingest.
MIN_EXTRACT_RECORDS = 1000

# Columns of a raw extract that the bronze layer drops.
RAW_EXTRA_COLUMNS = ("x_coordinate", "y_coordinate", "year", "location")

# The eighteen bronze columns in order.
BRONZE_COLUMNS = (
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "latitude", "longitude", "updated_on",
)

# Title Case headers of the public CSV extract and their column names.
RAW_HEADER_NAMES = {
    "ID": "id", "Case Number": "case_number", "Date": "date", "Block": "block",
    "IUCR": "iucr", "Primary Type": "primary_type", "Description": "description",
    "Location Description": "location_description", "Arrest": "arrest",
    "Domestic": "domestic", "Beat": "beat", "District": "district", "Ward": "ward",
    "Community Area": "community_area", "FBI Code": "fbi_code",
    "X Coordinate": "x_coordinate", "Y Coordinate": "y_coordinate", "Year": "year",
    "Updated On": "updated_on", "Latitude": "latitude", "Longitude": "longitude",
    "Location": "location",
}

# Argument limits of the dashboard queries.
GRANULARITIES = ("daily", "weekly", "monthly")
CHOROPLETH_LEVELS = ("district", "community_area")
CHOROPLETH_METRICS = ("count", "arrest_rate")
TRAILING_PRESETS = (0, 7, 30, 90)


def parse_date(value, strict: bool = False) -> dt.date | None:
    """A date from a date, datetime or ISO text; anything unreadable is None (or raises when strict)."""
    if value is None or (isinstance(value, str) and not value.strip()):
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value).strip())
    except ValueError:
        if strict:
            raise ValueError(f"not a date: {value!r}") from None
        return None


def _text_list(values) -> tuple[str, ...]:
    if values is None:
        return ()
    if isinstance(values, str):
        values = values.split(",")
    return tuple(v.strip() for v in values if v is not None and v.strip())


# Stands for a filter of which no value could be read: it matches nothing, not everything.
NO_AREA = -1


def _int_list(values) -> tuple[int, ...]:
    if values is None:
        return ()
    if isinstance(values, (str, int)):
        values = str(values).split(",")
    out = []
    for v in values:
        try:
            out.append(int(str(v).strip()))
        except ValueError:
            continue
    given = any(str(v).strip() for v in values)
    return tuple(out) if out or not given else (NO_AREA,)


@dataclass(frozen=True)
class Slice:
    """The dashboard filter: an inclusive date range, offense types and areas.

    An unset or unreadable date bound is open; an empty list means all values.
    Types are matched exactly (case-sensitive) against the offense dimension.
    District and community filters can only match located incidents.
    """

    from_date: dt.date | None = None
    to_date: dt.date | None = None
    types: tuple[str, ...] = ()
    districts: tuple[int, ...] = ()
    community_areas: tuple[int, ...] = ()

    @classmethod
    def of(cls, from_date=None, to_date=None, types: Iterable[str] | str | None = None,
           districts=None, community_areas=None, strict: bool = False) -> Slice:
        return cls(parse_date(from_date, strict), parse_date(to_date, strict), _text_list(types),
                   _int_list(districts), _int_list(community_areas))

    @property
    def needs_location(self) -> bool:
        return bool(self.districts or self.community_areas)


ALL = Slice()


def check_choice(name: str, value, allowed) -> None:
    if value not in allowed:
        raise ValueError(f"{name} must be one of {list(allowed)}, got {value!r}")


def check_range(name: str, value: int, low: int, high: int) -> None:
    if not isinstance(value, int) or isinstance(value, bool) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {value!r}")
