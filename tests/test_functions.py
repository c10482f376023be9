"""Identifier, date and prefix rules on small inputs, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.functions import is_digit_key, lenient_int, release_year, strip_prefix, whole_int
from reelhouse.functions.titles import normalize_text


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_int(spark):
    values = ["12", " 12 ", "2553.7", "-4.9", "+7", "12.", ".5", "x-5", "1e2", "", None, "2147483648",
              "-2147483648", "12\n", "1 2", "0012", ".", "-.5", "+", "1.2.3", "02147483647"]
    expected = [12, 12, 2553, -4, 7, 12, 0, None, None, None, None, None, -2147483648, 12, None, 12, 0, 0, None, None, 2147483647]
    assert _eval(spark, values, lenient_int) == expected


def test_normalized_titles():
    titles = ["Amélie & the  Straße!", "हिन्दी", "ＡＢＣ—1½", "--", "", None, "I'm"]
    assert [normalize_text(t) for t in titles] == ["amelie the strasse", "हनद", "abc 11 2", "", "", None, "i m"]


def test_whole_int(spark):
    values = ["12", " 12", "12.0", "x-5", "-3", "99999999999", None, "1954-03-22"]
    assert _eval(spark, values, whole_int) == [12, 12, None, None, -3, None, None, None]


def test_whole_int_never_differs_from_lenient_when_set(spark):
    values = ["12", " 12", "12.0", "+12", "-0", "7.25", "abc"]
    pairs = zip(_eval(spark, values, whole_int), _eval(spark, values, lenient_int))
    assert all(w is None or w == li for w, li in pairs)


def test_strip_prefix_counts_characters(spark):
    values = ["tt0123456", "tt", "", None, "ééé1", "0"]
    assert _eval(spark, values, lambda c: strip_prefix(c, 3)) == ["123456", "", "", None, "1", ""]
    assert _eval(spark, values, lambda c: strip_prefix(c, 2)) == ["0123456", "", "", None, "é1", ""]


def test_release_year_only_for_full_dates(spark):
    values = ["1995-10-30", "10/30/1995", "1995", None, "1995-1-3"]
    assert _eval(spark, values, release_year) == ["1995", None, None, None, None]


def test_digit_key(spark):
    values = ["123", " 123", "x-1", "", None, "1954-03-22"]
    assert _eval(spark, values, is_digit_key) == [True, False, False, False, False, False]
