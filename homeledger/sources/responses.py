"""Landed indicator API responses: one row per observation of each successful response.

A response counts when its status is 200 and its body is one strict JSON object holding an
``observations`` array.  Cut-off bodies, error objects and bodies without the array give no
rows.  Field text is kept as written (see ``homeledger.functions.json_text``).  Bodies are parsed
one at a time and handed on in small batches, so that a task's memory does not grow with the
number of responses; the exploded observations are built by Spark, so a large response fans out
across the plan like any other row.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.session import ship_package

from homeledger.functions.json_text import (JsonError, field_text, object_members,
                                             parse_document, scan_value, skip_ws)

OBSERVATION_FIELDS = ("date", "value", "realtime_start", "realtime_end")

_ELEMENT = T.StructType(
    [T.StructField("position", T.IntegerType()), T.StructField("is_object", T.BooleanType())]
    + [T.StructField(f, T.StringType()) for f in OBSERVATION_FIELDS]
    + [T.StructField("payload_json", T.StringType())])
_ELEMENTS = T.ArrayType(_ELEMENT)

PORTION = 4 << 20


def observation_elements(body) -> str | None:
    """JSON list describing each element of the body's observations array, or None when the
    body is not an object with such an array."""
    if body is None:
        return None
    try:
        parsed, members = parse_document(body)
    except JsonError:
        return None
    if members is None or "observations" not in members:
        return None
    value, start, _ = members["observations"]
    if not isinstance(value, list):
        return None
    out = []
    i = start + 1
    for position in range(len(value)):
        i = skip_ws(body, i)
        elem_start = i
        elem, i = scan_value(body, i)
        i = skip_ws(body, i)
        if i < len(body) and body[i] == ",":
            i += 1
        row = {"position": position, "is_object": isinstance(elem, dict)}
        if isinstance(elem, dict):
            fields, _ = object_members(body, elem_start)
            texts = {k: field_text(body, m) for k, m in fields.items()}
            row.update({f: texts.get(f) for f in OBSERVATION_FIELDS})
            row["payload_json"] = json.dumps(texts)
        out.append(row)
    return json.dumps(out)


def _with_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each body, the last column, by its elements, in batches of about ``PORTION`` characters."""
    for batch in batches:
        done, held, size = 0, [], 0
        for n, body in enumerate(batch.column("body"), 1):
            held.append(observation_elements(body.as_py()))
            size += len(held[-1] or "")
            if size >= PORTION or n == batch.num_rows:
                rest = batch.slice(done, len(held)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(held, pa.string())],
                                                 names=[*batch.schema.names[:-1], "elements"])
                done, held, size = n, [], 0


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Each response with ``_e``, its observations elements, or NULL when the response is not
    a status-200 JSON object holding an observations array (such responses are skipped)."""
    ship_package(responses.sparkSession)
    bodies = responses.select("response_id", "series_id", "status_code",
                              F.when(F.col("status_code") == F.lit(200), F.col("body")).alias("body"))
    schema = T.StructType([*bodies.schema.fields[:-1], T.StructField("elements", T.StringType())])
    return bodies.mapInArrow(_with_elements, schema).select(
        "response_id", "series_id", "status_code", F.from_json("elements", _ELEMENTS).alias("_e"))


def skipped_responses(parsed: DataFrame) -> DataFrame:
    """How many responses were skipped (not 200, or no readable observations array)."""
    return parsed.agg(F.count_if(F.col("_e").isNull()).alias("skipped_responses"))


def response_elements(responses: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per observations element of each successful response."""
    parsed = parsed if parsed is not None else parsed_responses(responses)
    return (parsed.where(F.col("_e").isNotNull())
            .select("response_id", "series_id", F.explode("_e").alias("_o"))
            .select("response_id", "series_id", "_o.*"))


def explode_observations(responses: DataFrame) -> DataFrame:
    """response_id, series_id, position and the element's date, value, realtime_start and
    realtime_end text (NULL when absent or when the element is not an object)."""
    return response_elements(responses).select(
        "response_id", "series_id", "position", *OBSERVATION_FIELDS)


def indicator_messages(responses: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One outgoing message per object element: source "api", the series, the element."""
    elements = response_elements(responses, parsed).where(F.col("is_object"))
    return elements.select(
        F.lit("api").alias("source"), F.col("series_id"),
        F.from_json("payload_json", T.MapType(T.StringType(), T.StringType())).alias("payload"))
