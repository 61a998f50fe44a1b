"""Jobs without reference SQL, checked against brute-force versions and their error bounds."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from homeledger.plans import jobs
from homeledger.sources import tables


def _payment(price, rate):
    r = rate / 100 / 12
    g = (1 + r) ** 360
    return price * 0.8 * (r * g) / (g - 1)


def _threshold(price, boundary):
    if price is None or price <= 0:
        return None
    if price * 0.8 / 360 >= boundary or _payment(price, 100.0) < boundary:
        return None
    lo, hi = 0.0, 100.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if _payment(price, mid) < boundary:
            lo = mid
        else:
            hi = mid
    return hi


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tier_threshold_rates_match_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = jobs.tier_threshold_rates(spark, data_dir).collect()
    states = jobs.gold_price_stats(spark, data_dir).select("state").count()
    assert len(rows) == 3 * states
    for r in rows:
        want = _threshold(r.avg_price, r.boundary)
        if want is None:
            assert r.threshold_rate is None, r
        else:
            assert r.threshold_rate == pytest.approx(want, rel=1e-6), r
            assert _payment(r.avg_price, r.threshold_rate) == pytest.approx(r.boundary, rel=1e-6)


def _rank_ok(value, prices):
    prices = sorted(prices)
    n = len(prices)
    lo = max(1, math.floor(0.49 * n))
    hi = min(n, math.ceil(0.51 * n))
    return value in prices[lo - 1:hi]


def test_approx_medians_within_rank_bounds(spark, data_dir):
    staged = jobs.stage_listings(spark, data_dir)
    by_city = {}
    for r in staged.where("state IS NOT NULL AND city IS NOT NULL").select(
            "state", "city", "price").collect():
        by_city.setdefault((r.state, r.city), []).append(r.price)
    out = jobs.approx_city_median_prices(spark, data_dir).collect()
    assert len(out) == len(by_city)
    for r in out:
        prices = [p for p in by_city[(r.state, r.city)] if p is not None]
        assert r.total_listings == len(by_city[(r.state, r.city)])
        if prices:
            assert _rank_ok(r.approx_median_price, prices), r
        else:
            assert r.approx_median_price is None
    national = jobs.approx_national_median_price(spark, data_dir).first()
    all_prices = [r.price for r in staged.select("price").collect() if r.price is not None]
    assert national.total_listings == staged.count()
    assert _rank_ok(national.approx_median_price, all_prices)


def test_approx_distinct_within_five_percent(spark, data_dir):
    exact = jobs.gold_market_overview(spark, data_dir).first()
    approx = jobs.approx_distinct_cities(spark, data_dir).first()
    assert abs(approx.approx_states - exact.total_states) <= 0.05 * exact.total_states
    assert abs(approx.approx_cities - exact.total_cities) <= 0.05 * exact.total_cities


def _reference_observations(responses):
    out = []
    for r in responses:
        if r.status_code != 200 or r.body is None:
            continue
        try:
            doc = json.loads(r.body, parse_float=str, parse_int=str,
                             parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("observations"), list):
            continue
        for pos, el in enumerate(doc["observations"]):
            fields = el if isinstance(el, dict) else {}

            def text(v):
                if isinstance(v, bool):
                    return "true" if v else "false"
                return None if v is None else v if isinstance(v, str) else ("json", v)
            out.append((r.response_id, r.series_id, pos,
                        *[text(fields.get(f)) for f in ("date", "value", "realtime_start",
                                                         "realtime_end")]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_explode_observations_matches_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    responses = tables.series_responses(spark, data_dir).collect()
    got = [tuple(r) for r in jobs.explode_observations(spark, data_dir).collect()]

    def norm(v):
        if isinstance(v, str) and v[:1] in "[{":
            return ("json", json.loads(v, parse_float=str, parse_int=str))
        return v
    got = sorted((tuple(norm(v) for v in r) for r in got), key=repr)
    assert got == _reference_observations(responses)


def test_rejected_reasons_are_consistent(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = jobs.rejected_messages(spark, odd).collect()
    routed = jobs.route_messages(spark, odd).where("feed = 'rejected'").count()
    assert len(rows) == routed
    assert all(r.reason for r in rows)
    null_values = [r for r in rows if r.message_value is None]
    assert all(r.reason == "null value" for r in null_values)


def test_consumer_lag_without_commit_is_partition_end(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = jobs.consumer_lag(spark, odd).collect()
    ends = {r.topic_partition: r.end_offset for r in tables.topic_messages(spark, odd)
            .groupBy("topic_partition").agg((F.max("message_offset") + 1).alias("end_offset"))
            .collect()}
    for r in rows:
        assert r.end_offset == ends[r.topic_partition]
        assert r.lag == r.end_offset - (r.committed_offset or 0)
