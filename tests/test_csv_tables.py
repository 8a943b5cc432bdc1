import datetime as dt

from pyspark.sql import types as T

from tansaku.sources import csv_tables


def test_round_trip_keeps_text_and_nulls(spark, scratch_dir):
    # Made-up listings with awkward text: commas, quotes, line breaks, edge
    # white space, U+3000, emoji, empty text and NULLs.
    ts = dt.datetime(2026, 11, 30, 1, 2, 3, 456789)
    rows = [
        ("p1", 'a, "quoted"\nline', "\t desc 　", "東京", "", 100, None, "1LDK", 20.5, 3, 5, True, ts, None),
        ("p2", "", None, " city ", "ward😀", None, 0, "", None, None, None, None, ts, ts),
        (None, "x", "y", None, None, -1, 1, "1ldk", 0.0, -3, 150, False, ts, ts),
    ]
    df = spark.createDataFrame(rows, csv_tables.LISTINGS_SCHEMA)
    csv_tables.write_csv_table(df, f"{scratch_dir}/csv_rt")
    back = {r["property_id"]: r for r in csv_tables.read_csv_table(spark, f"{scratch_dir}/csv_rt").collect()}
    for r in rows:
        got = back[r[0]]
        want = list(r)
        want[11] = bool(r[11]) if r[11] is not None else False
        assert tuple(got) == tuple(want)


def test_flag_texts(spark, scratch_dir):
    path = f"{scratch_dir}/flags.csv"
    lines = ["property_id,pet_ok", "a,1", "b, Yes ", "c,T", "d,y", "e,no", "f,", 'g,""', "h,0", "i,TRUE"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    schema = T.StructType([T.StructField("property_id", T.StringType()), T.StructField("pet_ok", T.BooleanType())])
    got = {r["property_id"]: r["pet_ok"] for r in csv_tables.read_csv_table(spark, path, schema).collect()}
    assert got == {"a": True, "b": True, "c": True, "d": True, "e": False, "f": False, "g": False, "h": False,
                   "i": True}
