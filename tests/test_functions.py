import datetime as dt


from blotter import functions as B
from blotter.config import Slice, parse_date
from blotter.functions import grid_size


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_parse_timestamp_formats_and_impossible_days(spark):
    rows = [("01/05/2024 12:30:00 AM",), ("2024-01-05T13:30:00",), ("02/30/2024 01:00:00 PM",),
            ("1/5/2024 12:30:00 AM",), (None,), ("03/10/2024 02:30:00 AM",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(B.parse_timestamp("v")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 0, 30), dt.datetime(2024, 1, 5, 13, 30), None, None, None,
                   dt.datetime(2024, 3, 10, 2, 30)]


def test_flags(spark):
    rows = [(v,) for v in ["1", "true", "True", " TRUE ", "0", "2", "false", None, "Y", "N"]]
    df = spark.createDataFrame(rows, "v string")
    codes = [r[0] for r in df.select(B.flag_code("v")).collect()]
    truth = [r[0] for r in df.select(B.flag_true("v")).collect()]
    assert codes == [1, 1, 1, 1, 0, None, 0, None, None, None]
    assert truth == [True, True, True, True, False, False, False, False, False, False]


def test_area_codes_truncate_and_keep_text(spark):
    rows = [("11.0",), (" 7 ",), ("7.9",), ("x",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(B.text_to_int("v")).collect()]
    assert got == [11, 7, 7, None, None]


def test_hours_to_update(spark):
    rows = [(dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 13, 30)),
            (dt.date(2024, 1, 5), dt.datetime(2024, 1, 4, 13, 30)),
            (dt.date(2024, 1, 5), dt.datetime(2026, 1, 5, 13, 30)),
            (dt.date(2024, 1, 5), None)]
    df = spark.createDataFrame(rows, "d date, t timestamp_ntz")
    got = [r[0] for r in df.select(B.hours_between_midnight("d", "t")).collect()]
    assert got == [13, 0, 8760, None]


def test_surrogate_key_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(B.surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1] and keys[0] == keys[2]
    nulls = [r[0] for r in df.select(B.key_or_null("x", "y")).collect()]
    assert nulls == [None, None, None]


def test_rates_round_half_up_and_half_even(spark):
    df = spark.createDataFrame([(1, 16), (0, 0)], "a long, t long")
    up = [r[0] for r in df.select(B.pct("a", "t")).collect()]
    even = [r[0] for r in df.select(B.pct("a", "t", half_even=True)).collect()]
    zero = [r[0] for r in df.select(B.pct("a", "t", null_as_zero=True)).collect()]
    assert up == [6.3, None] and even == [6.2, None] and zero == [6.3, 0.0]


def test_grid_cells():
    assert [str(grid_size(z)) for z in (8, 9, 14)] == ["0.05", "0.025", "0.001"]
    assert str(grid_size(3)) == "0.05"


def test_grid_bucket_rounds_to_nearest(spark):
    df = spark.createDataFrame([(41.675,), (41.674,), (-87.625,)], "v double")
    got = [r[0] for r in df.select(B.grid_bucket("v", grid_size(8))).collect()]
    assert got == [41.7, 41.65, -87.65]


def test_title_case_and_labels(spark):
    assert one(spark, B.title_case("v"), "HOTEL/MOTEL") == "Hotel/Motel"
    assert one(spark, B.title_case("v"), "ÉCOLE-JALAPEÑO STAND") == "École-Jalapeño Stand"
    assert one(spark, B.title_case("v"), "MOTOR_VEHICLE_THEFT") == "Motor Vehicle Theft"
    assert one(spark, B.title_case("v"), "NON-CRIMINAL") == "Non-Criminal"
    assert one(spark, B.normalised_label_key("v"), "criminal_damage") == "CRIMINAL DAMAGE"


def test_point_text_round_trip(spark):
    df = spark.createDataFrame([(41.8819, -87.6278), (None, -87.6)], "lat double, lon double")
    rows = df.select(B.point_wkt("lat", "lon").alias("w")).select("w", B.wkt_to_point("w").alias("p")).collect()
    assert rows[0]["w"] == "POINT (-87.6278 41.8819)"
    assert (rows[0]["p"]["lon"], rows[0]["p"]["lat"], rows[0]["p"]["srid"]) == (-87.6278, 41.8819, 4326)
    assert rows[1]["w"] is None and rows[1]["p"] is None


def test_haversine_and_downtown(spark):
    df = spark.createDataFrame([(41.8819, -87.6278), (None, -87.6), (41.885, -87.62)], "lat double, lon double")
    rows = df.select(B.haversine_km("lat", "lon").alias("d"), B.in_box("lat", "lon").alias("z")).collect()
    assert rows[0]["d"] == 0.0 and rows[0]["z"] is True
    assert rows[1]["d"] == 999999.0 and rows[1]["z"] is False
    assert 0.5 < rows[2]["d"] < 1.0 and rows[2]["z"] is True


def test_slice_parsing():
    s = Slice.of("2024-03-01", "not-a-date", " THEFT , ,BATTERY", "1,x,3", None)
    assert s.from_date == dt.date(2024, 3, 1) and s.to_date is None
    assert s.types == ("THEFT", "BATTERY") and s.districts == (1, 3) and not s.community_areas
    assert parse_date("2024-02-30") is None


def test_strict_dates_raise():
    import pytest
    with pytest.raises(ValueError):
        Slice.of("2024-13-01", strict=True)
    assert Slice.of("", None, strict=True).from_date is None
