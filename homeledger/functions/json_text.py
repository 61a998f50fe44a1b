"""Strict JSON reading that keeps each value's text as written.

Spark's JSON reader normalises numbers (``0.10`` becomes ``0.1``, ``1e5`` becomes ``100000.0``)
and accepts text after the closing brace, while the routing rules keep field text exactly as
sent and accept only one strict document.  These helpers walk a JSON object member by member
with the standard library's scanner and record where each value starts and ends, so numbers,
arrays and objects keep their original text.  They run inside Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import json
from json.decoder import scanstring

_WHITESPACE = " \t\n\r"


class JsonError(ValueError):
    """The text is not one strict JSON document of the expected shape."""


def _reject_constant(name):
    raise JsonError(f"non-standard constant {name}")


def _number(text: str) -> float:
    """Numbers are taken from the text as written, so their parsed value is never used."""
    return 0.0


_SCAN = json.JSONDecoder(parse_constant=_reject_constant, parse_float=_number,
                         parse_int=_number).scan_once


def skip_ws(s: str, i: int) -> int:
    n = len(s)
    while i < n and s[i] in _WHITESPACE:
        i += 1
    return i


def scan_value(s: str, i: int):
    """Parse one JSON value at ``s[i]``; return (python value, end index)."""
    try:
        return _SCAN(s, i)
    except StopIteration as exc:
        raise JsonError("expected a value") from exc
    except RecursionError as exc:
        raise JsonError("nested too deeply") from exc
    except ValueError as exc:
        raise JsonError(str(exc)) from exc


def object_members(s: str, i: int) -> tuple[dict, int]:
    """Parse the object starting at ``s[i] == '{'``.

    Returns ``({key: (value, start, end)}, end)``; a repeated key keeps its last value, as a
    JSON object read into a dictionary does.
    """
    if i >= len(s) or s[i] != "{":
        raise JsonError("expected an object")
    members: dict = {}
    i = skip_ws(s, i + 1)
    if i < len(s) and s[i] == "}":
        return members, i + 1
    while True:
        if i >= len(s) or s[i] != '"':
            raise JsonError("expected a key")
        try:
            key, i = scanstring(s, i + 1, True)
        except ValueError as exc:
            raise JsonError(str(exc)) from exc
        i = skip_ws(s, i)
        if i >= len(s) or s[i] != ":":
            raise JsonError("expected ':'")
        i = skip_ws(s, i + 1)
        start = i
        value, i = scan_value(s, i)
        members[key] = (value, start, i)
        i = skip_ws(s, i)
        if i < len(s) and s[i] == ",":
            i = skip_ws(s, i + 1)
            continue
        if i < len(s) and s[i] == "}":
            return members, i + 1
        raise JsonError("expected ',' or '}'")


def field_text(s: str, member) -> str | None:
    """Text of a member: a string's characters, true/false, a number, array or object as
    written, and NULL for JSON null or an absent member."""
    if member is None:
        return None
    value, start, end = member
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return s[start:end]


_FAST = json.JSONDecoder(parse_constant=_reject_constant, parse_float=str, parse_int=str)


def loads_keeping_number_text(s: str):
    """Parse one strict JSON document; numbers come back as their text as written."""
    try:
        return _FAST.decode(s)
    except RecursionError as exc:
        raise JsonError("nested too deeply") from exc
    except ValueError as exc:
        raise JsonError(str(exc)) from exc


def plain_text(value) -> str | None:
    """Text of a value parsed by ``loads_keeping_number_text`` that is not an array or object."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return value


def is_container(value) -> bool:
    return isinstance(value, (dict, list))


def parse_document(s: str):
    """Parse one strict JSON document with only white space around it; return its value and,
    for an object, its members with positions."""
    i = skip_ws(s, 0)
    if i < len(s) and s[i] == "{":
        members, end = object_members(s, i)
        if skip_ws(s, end) != len(s):
            raise JsonError("text after the document")
        return {k: v[0] for k, v in members.items()}, members
    value, end = scan_value(s, i)
    if skip_ws(s, end) != len(s):
        raise JsonError("text after the document")
    return value, None
