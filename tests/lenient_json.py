"""A small, independent reader of list cells used to check the Spark parsing.

It accepts JSON with single- or double-quoted strings, reads one top-level
value and ignores what follows it, and renders element fields as text the way
Spark's JSON reader does (strings as their content, integers as digits,
decimals as the shortest round-trip float text, nested values as compact JSON).
"""

from __future__ import annotations

import json
import re

_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_ESCAPES = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


class ParseError(ValueError):
    pass


class _Number:
    def __init__(self, text: str):
        self.text = text

    def render(self) -> str:
        if re.fullmatch(r"-?[0-9]+", self.text):
            return str(int(self.text))
        return repr(float(self.text))


def _value(s: str, i: int):
    while i < len(s) and s[i] in " \t\r\n":
        i += 1
    if i >= len(s):
        raise ParseError("end of text")
    c = s[i]
    if c in "\"'":
        return _string(s, i)
    if c == "[":
        out, i = [], i + 1
        i = _skip(s, i)
        if i < len(s) and s[i] == "]":
            return out, i + 1
        while True:
            v, i = _value(s, i)
            out.append(v)
            i = _skip(s, i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            if i < len(s) and s[i] == "]":
                return out, i + 1
            raise ParseError("bad array")
    if c == "{":
        out, i = {}, _skip(s, i + 1)
        if i < len(s) and s[i] == "}":
            return out, i + 1
        while True:
            i = _skip(s, i)
            if i >= len(s) or s[i] not in "\"'":
                raise ParseError("bad key")
            k, i = _string(s, i)
            i = _skip(s, i)
            if i >= len(s) or s[i] != ":":
                raise ParseError("missing colon")
            v, i = _value(s, i + 1)
            out[k] = v
            i = _skip(s, i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            if i < len(s) and s[i] == "}":
                return out, i + 1
            raise ParseError("bad object")
    for word, val in (("true", True), ("false", False), ("null", None)):
        if s.startswith(word, i):
            return val, i + len(word)
    m = _NUMBER.match(s, i)
    if m and m.end() > i:
        end = m.end()
        if end < len(s) and (s[end].isdigit() or s[end] in ".eE"):
            raise ParseError("bad number")
        return _Number(m.group(0)), end
    raise ParseError(f"unexpected {c!r}")


def _skip(s: str, i: int) -> int:
    while i < len(s) and s[i] in " \t\r\n":
        i += 1
    return i


def _string(s: str, i: int):
    quote, i, out = s[i], i + 1, []
    while i < len(s):
        c = s[i]
        if c == quote:
            return "".join(out), i + 1
        if c == "\\":
            if i + 1 >= len(s):
                raise ParseError("dangling escape")
            e = s[i + 1]
            if e == "u":
                out.append(chr(int(s[i + 2:i + 6], 16)))
                i += 6
                continue
            if e not in _ESCAPES:
                raise ParseError("bad escape")
            out.append(_ESCAPES[e])
            i += 2
            continue
        out.append(c)
        i += 1
    raise ParseError("unterminated string")


def _plain(v):
    if isinstance(v, _Number):
        return json.loads(v.render())
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    return v


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, _Number):
        return v.render()
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(_plain(v), separators=(",", ":"))


def list_array(cell: str | None):
    """The elements of an array cell, or None when the cell is not an array."""
    if cell is None:
        return None
    try:
        v, _ = _value(cell, 0)
    except (ParseError, ValueError, IndexError):
        return None
    return v if isinstance(v, list) else None


def object_elements(cell: str | None, code_field: str) -> list[tuple]:
    """(code, name) of each object element of a list cell."""
    arr = list_array(cell)
    if arr is None:
        return []
    return [(_as_text(e.get(code_field)), _as_text(e.get("name"))) for e in arr if isinstance(e, dict)]
