"""Small invented raw extracts for tests (made up for the tests, not real records)."""

from __future__ import annotations

from blotter.sources.raw import RAW_COLUMNS


def raw(**over):
    base = {
        "id": 1, "case_number": "HX100001", "date": "01/05/2024 01:30:00 PM", "block": "012XX N SAMPLE ST",
        "iucr": "0820", "primary_type": "THEFT", "description": "SIMPLE", "location_description": "STREET",
        "arrest": "false", "domestic": "false", "beat": "0111", "district": "1", "ward": "4",
        "community_area": "32", "fbi_code": "06", "x_coordinate": None, "y_coordinate": None, "year": "2024",
        "updated_on": "01/06/2024 08:00:00 AM", "latitude": "41.8819", "longitude": "-87.6278",
        "location": "(41.8819, -87.6278)",
    }
    base.update(over)
    return base


def frame(spark, rows):
    schema = ", ".join(f"{c} {'bigint' if c == 'id' else 'string'}" for c in RAW_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], schema)
