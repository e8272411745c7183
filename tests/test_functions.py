"""Edge cases of the column functions, on small invented values."""

from decimal import Decimal

import datetime as dt

from pyspark.sql import functions as F

from gigtable.functions import dates, numbers, text
from gigtable.operators import frames
from gigtable.plans.preset import SITE


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_titles(spark):
    pats = text.title_patterns("NHF")
    got = one_col(spark, ["NHF Night Shift @ Dock", "NHF", "NHF - Low Tide!", "NHF: Low Tide NHF",
                          "Dawn (late set)", "Night Café", "!!!", "straße"],
                  lambda c: text.normalize_title(c, pats))
    assert got == ["NIGHT SHIFT", "NHF", "LOW TIDE", "LOW TIDE", "DAWN (LATE SET", "NIGHT CAF", "", "STRASSE"]


def test_labels(spark):
    got = one_col(spark, ["DOCK/B (upper) hall (east)", "'t-Oude plein 5A", "HAVENHAL", "12-14A", "", None,
                          "a  b", "x y z"], text.normalize_label)
    assert got == ["Dock/b", "'t-oude Plein 5a", "Havenhal", "12-14a", "", None, "A  B", "X y Z"]


def test_flags(spark):
    df = spark.createDataFrame([("Sold out, cancelled",), (None,), ("SOLD  OUT",), ("cancelled",)], "s string")
    got = df.select(text.contains_flag(F.col("s"), "SOLD OUT"), text.contains_flag(F.col("s"), "CANCELLED")).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (False, False), (False, True)]


def test_prices(spark):
    values = ["Presale: 9,50 excl. feeDoor:  14,00", "Door:   4,00", "Presale: 18,00 excl. fee SOLD OUT",
              "Free entrance", "free entrance", "Presale: 120,00Door: 95,00", "Presale: 1.250,00Door: 95,00",
              None, "Door:\t7,25"]
    df = spark.createDataFrame([(v,) for v in values], "price string")
    pre = numbers.labelled_amount(F.col("price"), "Presale")
    door = numbers.labelled_amount(F.col("price"), "Door")
    pre, door = frames.mutual_fill(pre, door)
    got = [tuple(r) for r in df.select(numbers.comma_decimal(pre), numbers.comma_decimal(door)).collect()]
    D = Decimal
    assert got == [(D("9.50"), D("14.00")), (D("4.00"), D("4.00")), (D("18.00"), D("18.00")),
                   (D("0.00"), D("0.00")), (None, None), (None, D("95.00")), (D("95.00"), D("95.00")),
                   (None, None), (D("7.25"), D("7.25"))]


def test_dates(spark):
    df = spark.createDataFrame([("2006-10-20T22:30", "2006-10-21T05:00"), ("2006-10-20", None),
                                ("2006-10-20T--:--", "2006-10-21T01:00"), ("2006-10-28T23:00", "2006-10-29T05:00"),
                                ("2006-10-21T00:00", "2006-10-20T05:00"), ("2006-13-01T10:00", "x"),
                                ("2006-10-20T24:00", "2006-10-20TT10:00")], "s string, e string")
    sd, st = dates.date_part(F.col("s")), dates.time_part(F.col("s"))
    ed, et = dates.date_part(F.col("e")), dates.time_part(F.col("e"))
    got = [tuple(r) for r in df.select(sd, st, dates.duration_minutes(sd, st, ed, et)).collect()]
    d = dt.date
    assert got == [(d(2006, 10, 20), "22:30", 390.0), (d(2006, 10, 20), None, None), (d(2006, 10, 20), None, None),
                   (d(2006, 10, 28), "23:00", 360.0), (d(2006, 10, 21), "00:00", -1140.0), (None, "10:00", None),
                   (d(2006, 10, 20), None, None)]


def test_duration_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([("2006-10-28T23:00", "2006-10-29T05:00")], "s string, e string")
        sd, st = dates.date_part(F.col("s")), dates.time_part(F.col("s"))
        ed, et = dates.date_part(F.col("e")), dates.time_part(F.col("e"))
        assert df.select(dates.duration_minutes(sd, st, ed, et)).first()[0] == 360.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_genres(spark):
    values = ["Dub,\u00a0 deep house. 90's", "Dub, \u00a0deep", "slow jams !", "?!", None, "a,,b,"]
    got = one_col(spark, values, text.tokenize_tags)
    assert got == [["DUB", " DEEP HOUSE", "90S"], ["DUB", "DEEP"], ["SLOW JAMS "], [], None, ["A", "B"]]


def test_lineups(spark):
    got = one_col(spark, ["Ana (live, UK) vs Bo, Cy & Di b2b Ed,", "Ana en Bo, Bo", "Mia Enders", "Ana vs. Bo",
                          "O'Dea, O\u2019Day, O\u0092Doe", "Ana|-|Bo", None], text.tokenize_names)
    assert got == [["ANA", "BO", "CY & DI", "ED"], ["ANA", "BO", "BO"], ["MIA", "DERS"], ["ANA", ". BO"],
                   ["ODEA", "ODAY", "O\u0092DOE"], ["ANA|-|BO"], None]


def test_numbers(spark):
    got = one_col(spark, ["52.3", "-4.5", "n/a", "", "1e3", "5.", "+7", None], numbers.plain_double)
    assert got == [52.3, -4.5, None, None, None, None, 7.0, None]
    got = one_col(spark, ["0", "4294967296", "12.0", "-3", "ca 100", None], numbers.plain_int)
    assert got == [0, None, None, -3, None, None]
    assert one_col(spark, ["ca. 1.200 people", "unknown"], numbers.digits_only) == ["1200", ""]


def test_umbrella_rows(spark):
    df = spark.createDataFrame([("Night Harbour FESTIVAL",), ("Night Harbour Festival party",), (None,),
                                ("night harbour festivals",), ("Night  Harbour Festival",)], "name string")
    kept = [r[0] for r in frames.drop_umbrella_rows(df, SITE).collect()]
    assert kept == ["Night Harbour Festival party", "Night  Harbour Festival"]


def test_ansi_off_gives_same(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        test_numbers(spark)
        test_dates(spark)
        test_prices(spark)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_opt_in_corrections(spark):
    pats = text.title_patterns("NHF", unicode_edges=True)
    assert one_col(spark, ["Night Café", "!!!"], lambda c: text.normalize_title(c, pats)) == ["NIGHT CAFÉ", ""]
    assert one_col(spark, ["Dub,  deep"], lambda c: text.tokenize_tags(c, retrim=True)) == [["DUB", "DEEP"]]
    def strict(c):
        return text.tokenize_names(c, separator=text.LINEUP_SEPARATOR_WORD)

    assert one_col(spark, ["Mia Enders", "Ana vs. Bo", "Ana en Bo"], strict) == [["MIA ENDERS"], ["ANA", "BO"], ["ANA", "BO"]]
