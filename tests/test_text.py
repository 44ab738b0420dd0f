"""Splitting and number parsing of raw delimited text."""

from pyspark.sql import functions as F

from nearfield.functions.text import parse_finite_double, split_plain, split_quoted

# Made-up lines covering quoting edge cases.
CASES = {
    "": [""],
    "a,,b": ["a", "", "b"],
    "a,": ["a", ""],
    ",a": ["", "a"],
    ",,,": ["", "", "", ""],
    '"a,b",c': ["a,b", "c"],
    '"ab""c",d': ['ab"c', "d"],
    '"open, to the end': ["open, to the end"],
    '"abc"def,g': ["abcdef", "g"],
    'x"y,z': ['x"y', "z"],
    '"a,",b': ["a,", "b"],
    '"abc,': ["abc,"],
    " spaced , kept ": [" spaced ", " kept "],
    "naïve,東京,🚗": ["naïve", "東京", "🚗"],
    'a,"x"tail\nmore,c': ["a", "xtail\nmore", "c"],
    'a,"b"\r': ["a", "b\r"],
}


def test_split_quoted_edge_cases(spark):
    rows = list(CASES.items())
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(rows)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", split_quoted(F.col("line")).alias("f")).collect()}
    for i, (line, want) in enumerate(rows):
        assert got[i] == want, line


def test_split_quoted_long_quoted_field(spark):
    # A quoted description of many thousand characters must not exhaust the regex stack.
    body = ", ".join(["word"] * 20000)
    line = f'a,"{body}",b'
    df = spark.createDataFrame([(line,)], "line string")
    fields = df.select(split_quoted(F.col("line")).alias("f")).first()["f"]
    assert fields == ["a", body, "b"]


def test_split_plain_keeps_quotes(spark):
    df = spark.createDataFrame([('"tarn, lx",b,',)], "line string")
    assert df.select(split_plain(F.col("line")).alias("f")).first()["f"] == ['"tarn', ' lx"', "b", ""]


def test_parse_finite_double(spark):
    texts = ["12500", "12500.00", " 12500 ", "-3", "+4.5", "2012.0", "", "NaN", "Infinity", "call",
             "1e5", "12.", ".5", "1_000", "0x10", "1" * 400, "price", "12500\n"]
    want = [12500.0, 12500.0, 12500.0, -3.0, 4.5, 2012.0] + [None] * 12
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["v"] for r in df.orderBy("i").select(parse_finite_double(F.col("t")).alias("v")).collect()]
    assert got == want
