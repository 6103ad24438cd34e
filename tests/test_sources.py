

from blotter.sources.bronze import bronze_types
from blotter.sources.raw import conform_columns, read_csv_extract, verify_extract

HEADER = ("ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,"
          "District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,"
          "Location,Extra Column")


def test_csv_extract_with_title_case_headers(spark, scratch):
    # Made-up extract: a quoted place with a comma, one with a line break, a text id that is not a number.
    lines = [
        HEADER,
        '1,HX100001,01/05/2024 01:30:00 PM,012XX N SAMPLE ST,0820,THEFT,SIMPLE,"SCHOOL, PUBLIC",true,false,0111,'
        '1,4,32,06,,,2024,01/06/2024 08:00:00 AM,41.88,-87.62,"(41.88, -87.62)",x',
        '2,HX100002,2024-01-05T13:30:00,012XX N SAMPLE ST,0486,BATTERY,SIMPLE,"OTHER (SPECIFY)\nLINE TWO",1,0,0111,'
        '7.0,4,32,08B,,,2024,,41.88,-87.62,"(41.88, -87.62)",y',
        'abc,HX100003,2024-01-05T13:30:00,012XX N SAMPLE ST,0486,BATTERY,SIMPLE,STREET,Y,N,0111,'
        ',,,08B,,,2024,,,,,z',
    ]
    path = f"{scratch}/extract.csv"
    with open(path, "w") as out:
        out.write("\n".join(lines) + "\n")
    raw = read_csv_extract(spark, path)
    assert verify_extract(raw, minimum=3).first().asDict() == {"records": 3, "accepted": True}
    conformed = conform_columns(raw)
    assert "Extra Column" not in conformed.columns and conformed.columns[:3] == ["id", "case_number", "date"]
    typed = {r["case_number"]: r for r in bronze_types(raw).collect()}
    assert typed["HX100001"]["location_description"] == "SCHOOL, PUBLIC"
    assert typed["HX100001"]["iucr"] == "0820" and typed["HX100001"]["beat"] == "0111"
    assert typed["HX100002"]["location_description"] == "OTHER (SPECIFY)\nLINE TWO"
    assert typed["HX100002"]["district"] == 7 and typed["HX100002"]["arrest"] == 1
    assert typed["HX100003"]["id"] is None and typed["HX100003"]["arrest"] is None
    assert typed["HX100003"]["latitude"] is None
