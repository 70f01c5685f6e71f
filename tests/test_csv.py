"""CSV field splitting and strict type conversion."""

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions import convert
from shoplake.functions.csv import field, field_count, split_csv

# Made-up CSV lines for the test, several deliberately malformed.
CASES = [
    ("1,x,y", ["1", "x", "y"]),
    ("2,x,y,z", ["2", "x", "y", "z"]),
    ("3,x", ["3", "x"]),
    ('4,"x,q",y', ["4", "x,q", "y"]),
    ("5,x,y,", ["5", "x", "y", ""]),
    ('6,"say ""hi"", ok",y', ["6", 'say "hi", ok', "y"]),
    ("7,,", ["7", "", ""]),
    ('8,"",NA', ["8", "", "NA"]),
    ('"ab"c,d', ["abc", "d"]),
    ('a"b,c', ['a"b', "c"]),
    ('"open, never closed', ["open, never closed"]),
    (" spaced , kept ", [" spaced ", " kept "]),
]


def test_split_known_lines(spark):
    df = spark.createDataFrame([(line,) for line, _ in CASES], "line string")
    got = df.select("line", split_csv(F.col("line")).alias("f"), field_count(F.col("line")).alias("n"))
    for row in got.collect():
        want = dict(CASES)[row.line]
        assert list(row.f) == want, row.line
        assert row.n == len(want), row.line


text = st.text(alphabet=st.sampled_from(list('ab ,"é\'-;1')), max_size=8)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(text, min_size=1, max_size=6), min_size=1, max_size=5))
def test_split_round_trips_python_csv(spark, rows):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append((buf.getvalue(), fields))
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_csv(F.col("line")).alias("f")).collect()}
    for i, (line, fields) in enumerate(lines):
        expected = next(csv.reader([line])) if line else [""]
        assert got[i] == expected, line


def test_field_empty_and_missing_are_null(spark):
    df = spark.createDataFrame([("a,,c",)], "line string").select(split_csv(F.col("line")).alias("f"))
    row = df.select(field(F.col("f"), 0).alias("a"), field(F.col("f"), 1).alias("b"),
                    field(F.col("f"), 5).alias("z")).first()
    assert (row.a, row.b, row.z) == ("a", None, None)


def test_conversions(spark):
    values = ["12", "-7", "+3", "3.0", "1e3", "abc", " 5", "99999999999999999999",
              "2024-03-05 12:34:56", "2024-03-05T12:34:56Z", "3/5/2024", "2024-02-30 00:00:00",
              "true", "false", "True", ".5", "NaN", "1.", "-2.5E-1"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    c = F.col("v")
    rows = {r.v: r for r in df.select("v", convert.to_bigint(c).alias("i"), convert.to_double(c).alias("d"),
                                      convert.to_timestamp_utc(c).alias("t"),
                                      convert.to_boolean(c).alias("b")).collect()}
    assert rows["12"].i == 12 and rows["-7"].i == -7 and rows["+3"].i == 3
    assert rows["3.0"].i is None and rows["abc"].i is None and rows[" 5"].i is None
    assert rows["99999999999999999999"].i is None
    assert rows["1e3"].d == 1000.0 and rows[".5"].d == 0.5 and rows["1."].d == 1.0
    assert rows["-2.5E-1"].d == -0.25 and rows["NaN"].d is None and rows["abc"].d is None
    assert rows["2024-03-05 12:34:56"].t == dt.datetime(2024, 3, 5, 12, 34, 56)
    assert rows["2024-03-05T12:34:56Z"].t == dt.datetime(2024, 3, 5, 12, 34, 56)
    assert rows["3/5/2024"].t is None and rows["2024-02-30 00:00:00"].t is None
    assert rows["true"].b is True and rows["false"].b is False and rows["True"].b is None


def test_timestamps_read_as_utc_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-03-05 12:34:56",)], "v string")
        epoch = df.select(F.unix_timestamp(convert.to_timestamp_utc(F.col("v"))).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert epoch == int(dt.datetime(2024, 3, 5, 12, 34, 56, tzinfo=dt.timezone.utc).timestamp())
