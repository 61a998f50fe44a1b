"""Properties: results do not depend on partitioning, and routing agrees with a brute-force
reading on generated messages."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from homeledger.operators import marts
from homeledger.operators.messages import route_value
from homeledger.plans import jobs
from tests.test_routing import _as_comparable_text, _comparable, reference_route


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_marts_do_not_depend_on_partitioning(spark, data_dir):
    listings = jobs.stage_listings(spark, data_dir)
    indicators = jobs.stage_indicators(spark, data_dir)
    one = listings.coalesce(1)
    many = listings.repartition(13)
    for build in (marts.gold_city_stats, marts.gold_property_segments):
        assert _rows(build(one)) == _rows(build(many))
    for build in (marts.gold_price_stats, marts.gold_market_overview, marts.gold_affordability):
        assert _rows(build(one, indicators)) == _rows(build(many, indicators.repartition(5)))


_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                     st.floats(allow_nan=False, allow_infinity=False),
                     st.text(max_size=8), st.sampled_from(["dataset", "api", "other", " 1.50 "]))
_values = st.recursive(_scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=6)
_keys = st.sampled_from(["source", "payload", "series_id", "price", "city", "bed", "date",
                         "value", "zip_code", "extra key", "state"])
_documents = st.dictionaries(_keys, _values, max_size=6)


@settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(doc=st.one_of(_documents, _values), spaced=st.booleans())
def test_routing_agrees_with_brute_force_on_generated_messages(doc, spaced):
    # made-up message bodies generated for the test
    text = json.dumps(doc, separators=(", ", ": ") if spaced else (",", ":"))
    raw = text.encode("utf-8")
    got = route_value(raw)
    feed, fields = reference_route(raw)
    assert got["feed"] == feed
    for name, want in (fields or {}).items():
        assert _as_comparable_text(got.get(name)) == _comparable(want), (name, text)


_median_values = st.lists(
    st.one_of(st.none(), st.floats(allow_nan=False, width=64, min_value=-1e300, max_value=1e300),
              st.sampled_from([0.0, -0.0, 1.0, 250000.0, 1e-300, float("inf"), float("-inf")])),
    min_size=0, max_size=40)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                  HealthCheck.function_scoped_fixture])
@given(values=_median_values, weights=st.lists(st.integers(0, 4), min_size=40, max_size=40),
       parts=st.integers(1, 6))
def test_exact_median_matches_sorting(spark, values, weights, parts):
    from homeledger.operators.median import exact_median
    rows = [(v, w) for v, w in zip(values, weights)]
    df = spark.createDataFrame(rows, "v double, w long").repartition(parts)
    expanded = sorted(v for v, w in rows if v is not None for _ in range(w))
    got = exact_median(df, [], "v", weight="w").first()["median"]
    if not expanded:
        assert got is None
        return
    n = len(expanded)
    lo, hi = expanded[(n - 1) // 2], expanded[n // 2]
    want = lo if lo == hi else lo + (hi - lo) * 0.5
    if want != want:
        assert got != got
    else:
        assert got == want
