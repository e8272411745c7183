"""Raw CSV store round trips and year-wise overwrites."""

import tempfile

from gigtable.plans.preset import RAW_FIELDS
from gigtable.sources import stores

SCHEMA = ", ".join(f"{c} string" for c in RAW_FIELDS) + ", year int"
# Made-up values covering quoting, white space, line breaks and control characters.
ODD_VALUES = [None, "", " a ", 'say "hi", ok', "line1\nline2", "cr\rhere", "crlf\r\nx", " nb", "x\u0092y",
              "\x01\x0b\x1f", '"', ",", "  ", "\\", '\\"q', "#c"]


def test_round_trip_is_exact(spark):
    rows = [tuple([v] * 14) + (2005 + i % 3,) for i, v in enumerate(ODD_VALUES)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = tempfile.mkdtemp(prefix="store-") + "/raw"
    stores.write_raw_store(df, path)
    back = stores.read_raw_store(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_overwrite_replaces_only_present_years(spark):
    first = [tuple([f"a{y}"] * 14) + (y,) for y in (2005, 2006, 2007)]
    second = [tuple(["b"] * 14) + (2006,), tuple(["c"] * 14) + (2006,)]
    path = tempfile.mkdtemp(prefix="store-") + "/raw"
    stores.write_raw_store(spark.createDataFrame(first, SCHEMA), path)
    stores.write_raw_store(spark.createDataFrame(second, SCHEMA), path)
    got = sorted((r.name, r.year) for r in stores.read_raw_store(spark, path).collect())
    assert got == [("a2005", 2005), ("a2007", 2007), ("b", 2006), ("c", 2006)]
