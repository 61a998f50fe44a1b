"""Column expressions and the exact median against brute-force Python versions."""

import math
import random

import numpy as np
import pytest

from homeledger.functions.numbers import (affordability_tier, bedroom_segment, monthly_payment,
                                          parse_bedrooms, parse_decimal, parse_indicator_value,
                                          parse_iso_date, round_half_away, segment_sort_order)
from homeledger.operators.median import exact_median


def test_parse_rules(spark):
    texts = ["1", " 450000 ", "1e5", "$1,250,000", "TBD", "abc", "", "NaN", "inf", "1d", "+3",
             "-2.5", ".5", "5.", "2.5", "3.5", "2.7", "99999999999", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_decimal("t").alias("d"), parse_bedrooms("t").alias("b"),
        parse_indicator_value("t").alias("v")).collect()
    got = {r.t: (r.d, r.b, r.v) for r in rows}
    assert got["1"] == (1.0, 1, 1.0)
    assert got[" 450000 "][0] == 450000.0
    assert got["1e5"][0] == 100000.0
    for bad in ("$1,250,000", "TBD", "abc", "", "inf", "1d"):
        assert got[bad][:2] == (None, None)
    assert got["NaN"][0] is None and math.isnan(got["NaN"][2])
    assert got["2.5"][1] == 2 and got["3.5"][1] == 4 and got["2.7"][1] == 3
    assert got["-2.5"][1] == -2
    assert got["99999999999"] == (99999999999.0, None, 99999999999.0)
    assert got[None] == (None, None, None)


def test_iso_dates(spark):
    rows = spark.createDataFrame([(t,) for t in ["2024-02-30", "2023/07/01", "2024-01-05",
                                                 "07-01-2023", " 2024-01-05"]], "t string") \
        .select("t", parse_iso_date("t").alias("d")).collect()
    got = {r.t: r.d for r in rows}
    assert str(got["2024-01-05"]) == "2024-01-05"
    assert got["2024-02-30"] is None and got["2023/07/01"] is None and got["07-01-2023"] is None
    assert got[" 2024-01-05"] is None


def test_rounding_works_on_the_binary_double(spark):
    rows = spark.createDataFrame([(1.005,), (0.285,), (2.5,), (-2.5,), (None,)], "x double") \
        .select(round_half_away("x", 2).alias("r2"), round_half_away("x", 0).alias("r0")).collect()
    assert [r.r2 for r in rows] == [1.0, 0.28, 2.5, -2.5, None]
    assert [r.r0 for r in rows] == [1.0, 0.0, 3.0, -3.0, None]


def test_payment_and_tiers(spark):
    df = spark.createDataFrame([(150000.0, 6.0), (100000.0, 0.0), (100000.0, None),
                                (None, 6.0)], "p double, r double")
    rows = df.select(round_half_away(monthly_payment("p", "r"), 2).alias("pay")).collect()
    assert rows[0].pay == 719.46
    assert rows[1].pay is None and rows[2].pay is None and rows[3].pay is None
    tiers = spark.createDataFrame([(999.99,), (1000.0,), (2000.0,), (3500.0,), (None,)],
                                  "x double").select(affordability_tier("x").alias("t")).collect()
    assert [t.t for t in tiers] == ["$", "$$", "$$$", "$$$$", "$$$$"]


def test_segments(spark):
    rows = spark.createDataFrame([(None,), (0,), (1,), (4,), (5,), (-1,), (72,)], "b int").select(
        bedroom_segment("b").alias("s"), segment_sort_order("b").alias("o")).collect()
    assert [(r.s, r.o) for r in rows] == [("Unknown", 6), ("Studio", 0), ("1-Bed", 1),
                                          ("4-Bed", 4), ("5+ Bed", 5), ("5+ Bed", 5),
                                          ("5+ Bed", 5)]


def _brute_median(values):
    values = sorted(v for v in values if v is not None)
    if not values:
        return None
    n = len(values)
    lo, hi = values[(n - 1) // 2], values[n // 2]
    return lo if lo == hi else lo + (hi - lo) * 0.5


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    # a hot group holding most rows, many small groups, ties, negatives, zeros and NULLs
    for _ in range(3000):
        rows.append(("hot", float(rnd.choice([100, 250000, 250100, 1e9, -5, 0, 0.125]))))
    for g in range(200):
        for _ in range(rnd.randint(1, 6)):
            rows.append((f"g{g}", rnd.choice([None, float(rnd.randint(-50, 50)),
                                              rnd.random() * 1e6])))
    rows.append(("only_null", None))
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for k, vals in groups.items():
        want = _brute_median(vals)
        if want is None:
            assert k not in got
        else:
            assert got[k] == pytest.approx(want, rel=1e-12, abs=1e-9), k
    overall = exact_median(df, [], "v").first()["median"]
    assert overall == pytest.approx(_brute_median([v for _, v in rows]))


def test_weighted_median_equals_expanded(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 1), (10.0, 4), (7.0, 0)], "v double, w long")
    got = exact_median(df, [], "v", weight="w").first()["median"]
    assert got == float(np.median([1.0] * 3 + [2.0] + [10.0] * 4))


def test_alphabet_check_equals_the_decimal_pattern(spark):
    """Cast-after-alphabet-check accepts exactly the texts the decimal pattern accepts."""
    import itertools
    import re

    from homeledger.functions.numbers import DECIMAL_PATTERN
    pieces = ["", "1", "12", ".", "5", "e", "E", "+", "-", " ", "\t", "0", "d", "x", "inf", "NaN"]
    texts = sorted({"".join(p) for p in itertools.product(pieces, repeat=3)})
    got = {r.t: r.d for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select("t", parse_decimal("t").alias("d")).collect()}
    pattern = re.compile(DECIMAL_PATTERN)
    for t in texts:
        assert (got[t] is not None) == bool(pattern.match(t)), repr(t)
