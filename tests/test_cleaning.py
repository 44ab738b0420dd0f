"""Cleaning of raw listing lines: positions, parsing, vocabulary and reasons."""

import pytest
from pyspark.sql import functions as F

from nearfield.operators.cleaning import Vocabulary, clean_listings, load_vocabulary, triage_lines

# The category vocabulary: accepted words and their ordinal codes.
VOCAB = Vocabulary({
    "condition": {"new": 0, "like new": 1, "excellent": 2, "good": 3, "fair": 4, "salvage": 5},
    "cylinders": {"4 cylinders": 0, "6 cylinders": 1, "8 cylinders": 2},
    "fuel": {"gas": 0, "diesel": 1},
    "title_status": {"clean": 0, "rebuilt": 1, "salvage": 2},
    "transmission": {"automatic": 0, "manual": 1},
})

# A made-up feed line and variations of it.
BASE = ["a", "b", "c", "d", "e", "9500", "2012", "x", "y", "good", "6 cylinders", "gas", "88000", "clean", "manual"]


def line(**changes):
    fields = list(BASE)
    for pos, value in changes.items():
        fields[int(pos[1:])] = value
    return ",".join(fields)


def _clean(spark, lines, quoted=True):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    return {r["id"]: r for r in clean_listings(df, VOCAB, quoted=quoted).collect()}


def test_base_line_cleans(spark):
    got = _clean(spark, [",".join(BASE)])
    r = got[0]
    assert (r["price"], r["year"], r["condition"], r["cylinders"], r["fuel"], r["odometer"], r["title"],
            r["transmission"]) == (9500.0, 2012.0, 3, 1, 0, 88000.0, 0, 1)


@pytest.mark.parametrize("changes,kept", [
    ({"f5": "1000"}, False), ({"f5": "200000"}, False), ({"f5": ""}, False), ({"f5": "price"}, False),
    ({"f5": "1000.01"}, True), ({"f5": "199999.99"}, True), ({"f9": "Good"}, False), ({"f9": " good"}, False),
    ({"f6": "NaN"}, False), ({"f12": "Infinity"}, False), ({"f10": "5 cylinders"}, False),
    ({"f11": "electric"}, False), ({"f13": "lien"}, False), ({"f14": "other"}, False),
    ({"f7": '"x,z"'}, True),
])
def test_cleaning_cases(spark, changes, kept):
    assert (0 in _clean(spark, [line(**changes)])) == kept


def test_quoted_comma_shifts_plain_split(spark):
    shifted = line(f7='"x,z"')
    assert 0 in _clean(spark, [shifted], quoted=True)
    assert 0 not in _clean(spark, [shifted], quoted=False)


def test_short_and_trailing_empty_lines_drop(spark):
    short = ",".join(BASE[:14])
    trailing = ",".join(BASE[:14]) + ","
    assert _clean(spark, [short, trailing, ""]) == {}


def test_reject_reasons_first_failing_check(spark):
    lines = {
        0: ",".join(BASE[:10]),
        1: line(f5="call", f6="NaN"),
        2: line(f6="n/a", f9="Good"),
        3: line(f12=""),
        4: line(f9="Good", f14="cvt"),
        5: line(f10="V8"),
        6: line(f11="electric"),
        7: line(f13="lien"),
        8: line(f14="other"),
        9: line(f5="0"),
        10: line(),
    }
    df = spark.createDataFrame(list(lines.items()), "line_id long, line string")
    got = {r["line_id"]: r["reason"] for r in triage_lines(df, VOCAB).collect()}
    assert got == {0: "short", 1: "price", 2: "year", 3: "odometer", 4: "condition", 5: "cylinders",
                   6: "fuel", 7: "title_status", 8: "transmission", 9: "price_range", 10: None}


def test_every_line_lands_once(spark, odd):
    from nearfield.plans.common import feed_lines, vocabulary
    from nearfield.plans.ingest import listing_rows, quarantine_rows, triage_feed

    lines = feed_lines(spark, odd)
    triaged = triage_feed(lines, vocabulary(spark, odd))
    ok, bad = listing_rows(triaged), quarantine_rows(triaged)
    assert ok.count() + bad.count() == lines.count()
    assert ok.select("id").join(bad.select(F.col("line_id").alias("id")), "id").count() == 0


def test_field_with_very_many_words(spark):
    """Such a field is coded by a join, with the same results as by a map."""
    words = [(f, w, c) for f, own in VOCAB.codes.items() for w, c in own.items()]
    words += [("fuel", f"made-up fuel {i}", i) for i in range(2, 1500)] + [("fuel", "gas", 0)]
    vocab = load_vocabulary(spark.createDataFrame(words, "field string, value string, code int"))
    assert list(vocab.tables) == ["fuel"] and vocab.max_code("fuel") == 1499 and vocab.codes["condition"] == VOCAB.codes["condition"]
    lines = [",".join(BASE), line(f11="made-up fuel 1400"), line(f11="electric"), line(f11="diesel", f9="new"), "cut,short"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert {r["id"]: r["fuel"] for r in clean_listings(df, vocab).collect()} == {0: 0, 1: 1400, 3: 1}
    assert {r["line_id"]: r["reason"] for r in triage_lines(df, vocab).collect()} == {0: None, 1: None, 2: "fuel", 3: None, 4: "short"}
