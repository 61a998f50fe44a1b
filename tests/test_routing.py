"""Message routing against an independent brute-force reading with the standard JSON parser."""

import json
import os

import pytest

from homeledger.functions.text import LISTING_FIELDS
from homeledger.operators.messages import route_messages, route_value
from homeledger.sources import tables


def _reject_constant(name):
    raise ValueError(name)


def reference_route(raw):
    """Feed and routed field values by the consumer's rules, using json.loads directly."""
    if raw is None:
        return "rejected", None
    try:
        text = bytes(raw).decode("utf-8")
        doc = json.loads(text, parse_constant=_reject_constant, parse_float=str, parse_int=str)
    except ValueError:
        return "rejected", None
    if not isinstance(doc, dict) or not doc:
        return "rejected", None
    source = doc.get("source")
    if source in ("dataset", "api"):
        if "payload" in doc and not isinstance(doc["payload"], dict):
            return "rejected", None
        payload = doc.get("payload", {})
        if source == "dataset":
            return "listing", {f: payload.get(f) for f in LISTING_FIELDS}
        return "indicator", {"series_id": doc.get("series_id"), "date": payload.get("date"),
                             "value": payload.get("value")}
    return "listing", {f: doc.get(f) for f in LISTING_FIELDS}


def _comparable(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return ("json", json.dumps(v, sort_keys=True))
    return v


def _as_comparable_text(v):
    if v is None:
        return None
    try:
        parsed = json.loads(v, parse_float=str, parse_int=str)
    except ValueError:
        return v
    if isinstance(parsed, (dict, list)):
        return ("json", json.dumps(parsed, sort_keys=True))
    return v


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_routing_matches_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    messages = tables.topic_messages(spark, data_dir)
    raw = {(r.topic_partition, r.message_offset): r.message_value
           for r in messages.select("topic_partition", "message_offset", "message_value").collect()}
    routed = route_messages(messages).collect()
    assert len(routed) == len(raw)
    for row in routed:
        feed, fields = reference_route(raw[(row.topic_partition, row.message_offset)])
        assert row.feed == feed, (row, raw[(row.topic_partition, row.message_offset)])
        if fields:
            for name, want in fields.items():
                assert _as_comparable_text(row[name]) == _comparable(want), (name, row)


# Made-up message values covering the routing edge cases.
EDGE_CASES = [
    (b'{"source":"dataset","payload":{"price":5.0,"bed":3.0}}', "listing"),
    (b'{"source":"dataset"}', "listing"),
    (b'{"source":"api","series_id":"A","payload":{"date":"2024-01-04","value":"1","series_id":"B"}}',
     "indicator"),
    (b'{"source":"api","series_id":"A"}', "indicator"),
    (b'{"city":"Hilo","price":7}', "listing"),
    (b'{"source":"other","price":7}', "listing"),
    (b'{"source":"api","payload":null}', "rejected"),
    (b'{"source":"api","payload":5}', "rejected"),
    (b"{}", "rejected"),
    (b"[1]", "rejected"),
    (b"null", "rejected"),
    (b"{bad", "rejected"),
    (b'{"price": NaN}', "rejected"),
    (b'{"price": 1} trailing', "rejected"),
    (b'\xff\xfe{"price":1}', "rejected"),
    (b"", "rejected"),
    (None, "rejected"),
    (b'  {"price": 0.10, "bed": 1e5}  ', "listing"),
]


@pytest.mark.parametrize("value,feed", EDGE_CASES)
def test_edge_case_feeds(value, feed):
    assert route_value(value)["feed"] == feed


def test_field_text_is_kept_as_written():
    out = route_value(b'{"price": 0.10, "bed": 1e5, "city": "A\\u00e9", "zip_code": "00601",'
                      b' "bath": true, "acre_lot": null, "street": [1, 2.50]}')
    assert out["price"] == "0.10"
    assert out["bed"] == "1e5"
    assert out["city"] == "Aé"
    assert out["zip_code"] == "00601"
    assert out["bath"] == "true"
    assert out["acre_lot"] is None
    assert json.loads(out["extra_json"]) == {"street": "[1, 2.50]"}


def test_indicator_series_comes_from_envelope():
    out = route_value(b'{"source":"api","series_id":"A","payload":{"date":"2024-01-04",'
                      b'"value":"1","series_id":"B","realtime_start":"x"}}')
    assert out["series_id"] == "A"
    assert (out["date"], out["value"]) == ("2024-01-04", "1")
    assert json.loads(out["extra_json"]) == {"realtime_start": "x"}
    legacy = route_value(b'{"source":"other","price":7}')
    assert json.loads(legacy["extra_json"]) == {"source": "other"}
