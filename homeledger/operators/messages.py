"""Topic messages: decoding, routing to feeds, and encoding of outgoing messages.

Routing rules.  A message is rejected when its value is NULL, not UTF-8, not exactly one strict
JSON document, not an object, or an empty object.  ``source`` "dataset" makes a listing from the
``payload`` object (no payload gives an all-NULL listing); ``source`` "api" makes an indicator
observation with date and value from the payload and ``series_id`` from the envelope; a payload
that is present but not an object is rejected.  Any other or absent source makes the whole
object a listing.  Keys beyond the routed fields are kept in ``extra``.

Decoding is per message and needs no shuffle: it runs as a vectorized pandas UDF over Arrow
batches of the value bytes, and everything after it is built-in column expressions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.functions.json_text import (JsonError, field_text, is_container,
                                             loads_keeping_number_text, object_members,
                                             parse_document, plain_text)
from homeledger.functions.text import LISTING_FIELDS, null_missing_token
from homeledger.session import ship_package

FEED_LISTING = "listing"
FEED_INDICATOR = "indicator"
FEED_REJECTED = "rejected"
INDICATOR_FIELDS = ("series_id", "date", "value")

ROUTED_FIELDS = (*LISTING_FIELDS, *INDICATOR_FIELDS)
ROUTED_SCHEMA = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("reason", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in ROUTED_FIELDS]
    + [T.StructField("extra_json", T.StringType())])

BRONZE_COLUMNS = ("topic_partition", "message_offset", "feed", *ROUTED_FIELDS, "extra")


def _rejected(reason: str) -> dict:
    return {"feed": FEED_REJECTED, "reason": reason}


def _extra_json(texts: dict, skip) -> str | None:
    extra = {k: v for k, v in texts.items() if k not in skip}
    return json.dumps(extra) if extra else None


def _routed(source, envelope: dict, fields: dict) -> dict:
    """Route a decoded envelope whose field values are already text."""
    if source == "api":
        return {"feed": FEED_INDICATOR, "series_id": envelope.get("series_id"),
                "date": fields.get("date"), "value": fields.get("value"),
                "extra_json": _extra_json(fields, INDICATOR_FIELDS)}
    out = {"feed": FEED_LISTING, "extra_json": _extra_json(fields, LISTING_FIELDS)}
    out.update({f: fields.get(f) for f in LISTING_FIELDS})
    return out


def _route_with_spans(s: str) -> dict:
    """Routing that keeps arrays and objects as their original JSON text (slower path)."""
    parsed, members = parse_document(s)
    source = parsed.get("source")
    envelope = {k: field_text(s, m) for k, m in members.items()}
    if isinstance(source, str) and source in ("dataset", "api"):
        payload = members.get("payload")
        fields = {}
        if payload is not None:
            inner, _ = object_members(s, payload[1])
            fields = {k: field_text(s, m) for k, m in inner.items()}
        return _routed(source, envelope, fields)
    return _routed(None, envelope, envelope)


def _texts(fields: dict):
    """Field values as text in one pass, or None when one of them is an array or object (those
    need their original JSON text, which only the slower span-keeping path has)."""
    out = {}
    for k, v in fields.items():
        t = type(v)
        if t is str or v is None:
            out[k] = v
        elif t is bool:
            out[k] = "true" if v else "false"
        else:
            return None
    return out


def route_value(value) -> dict:
    """Route one message value (bytes or None) to a dict of the routed struct's fields.

    Whatever a message holds, it is routed or rejected, never an error: one that cannot be read, is
    nested too deeply, or escapes half a surrogate pair (which no UTF-8 text can hold) is rejected.
    """
    try:
        routed = _route(value)
        "".join(v for v in routed.values() if isinstance(v, str)).encode("utf-8")
    except JsonError:
        return _rejected("invalid json")
    except UnicodeEncodeError:
        return _rejected("lone surrogate")
    return routed


def _route(value) -> dict:
    if value is None:
        return _rejected("null value")
    try:
        s = value.decode("utf-8") if type(value) is bytes else bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return _rejected("invalid utf-8")
    doc = loads_keeping_number_text(s)
    if type(doc) is not dict:
        return _rejected("not an object")
    if not doc:
        return _rejected("empty object")
    source = doc.get("source")
    if source == "dataset" or source == "api":
        fields = doc.get("payload", {})
        if type(fields) is not dict:
            return _rejected("payload not an object")
        texts = _texts(fields)
        series = doc.get("series_id")
        if texts is None or is_container(series):
            return _route_with_spans(s)
        return _routed(source, {"series_id": plain_text(series)}, texts)
    texts = _texts(doc)
    if texts is None:
        return _route_with_spans(s)
    return _routed(None, texts, texts)


@F.pandas_udf(ROUTED_SCHEMA)
def _route_udf(values: pd.Series) -> pd.DataFrame:
    rows = [route_value(v) for v in values]
    return pd.DataFrame({name: pd.Series([row.get(name) for row in rows], dtype=object)
                         for name in ROUTED_SCHEMA.fieldNames()})


# Upper bound on the partitions a small input is spread over before per-row Python work.
MAX_SPREAD = 256


def spread_for_python(df: DataFrame) -> DataFrame:
    """Spread a batch input that has fewer partitions than cores before per-row Python work.

    Large inputs already arrive in many splits and are left alone; a small file (often a
    single row group) would otherwise be decoded by one task.
    """
    if df.isStreaming:
        return df
    target = min(df.sparkSession.sparkContext.defaultParallelism, MAX_SPREAD)
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def route_messages(messages: DataFrame, keep=("topic_partition", "message_offset")) -> DataFrame:
    """Add the routed fields to each message: ``feed``, ``reason`` (rejects only), the eight
    listing fields, ``series_id``, ``date``, ``value`` and ``extra`` (other keys, or NULL)."""
    ship_package(messages.sparkSession)
    messages = spread_for_python(messages)
    routed = messages.select(*keep, _route_udf(F.col("message_value")).alias("_r"))
    return routed.select(
        *keep, "_r.feed", "_r.reason", *[F.col(f"_r.{f}") for f in ROUTED_FIELDS],
        F.from_json("_r.extra_json", T.MapType(T.StringType(), T.StringType())).alias("extra"))


def bronze_rows(routed: DataFrame) -> DataFrame:
    """The bronze layout: partition, offset, feed, routed text fields and extra."""
    return routed.select(*BRONZE_COLUMNS)


def feed_counts(routed: DataFrame) -> DataFrame:
    """Messages per feed (feeds without messages have no row)."""
    return routed.groupBy("feed").agg(F.count(F.lit(1)).alias("messages"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be routed, with their original bytes and a reason label."""
    routed = route_messages(messages, keep=("topic_partition", "message_offset", "published_at",
                                            "message_value"))
    return (routed.where(F.col("feed") == F.lit(FEED_REJECTED))
            .select("topic_partition", "message_offset", "published_at", "message_value",
                    "reason"))


# ---- encoding (the producer side) ------------------------------------------------------------

PAYLOAD_TYPE = T.MapType(T.StringType(), T.StringType())


def listing_messages(listing_text: DataFrame, fields) -> DataFrame:
    """One message per listing row: source "dataset" and a payload of its present fields.

    Fields that are NULL or a missing-value token are left out of the payload.
    """
    entries = F.array(*[F.struct(F.lit(f).alias("k"), null_missing_token(f).alias("v"))
                        for f in fields])
    present = F.filter(entries, lambda e: e["v"].isNotNull())
    return listing_text.select(
        F.lit("dataset").alias("source"),
        F.lit(None).cast("string").alias("series_id"),
        F.map_from_entries(present).alias("payload"))


def message_value(messages: DataFrame) -> DataFrame:
    """UTF-8 JSON bytes of each message: {"source", "series_id" (indicators), "payload"}."""
    envelope = F.to_json(F.struct("source", "series_id", "payload"))
    return messages.select(F.encode(envelope, "UTF-8").alias("message_value"))
