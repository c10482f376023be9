"""Reading cells that hold Python literals, such as ``[{'iso_639_1': 'de', 'name': None}]``.

Unlike a JSON reader this one knows ``None`` and Python's escapes, and can keep what a broken cell still holds.
"""

from __future__ import annotations

import ast
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*")|(?P<word>None|True|False)\b
                       |(?P<number>[+-]?(?:0+|[1-9][0-9]*)(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?(?![0-9A-Za-z_.]))|(?P<mark>[][{},:]))""", re.X | re.S)

LINKS = T.ArrayType(T.StructType([T.StructField("code", T.StringType()), T.StructField("name", T.StringType())]))


class Broken(ValueError):
    """The text ends or goes on in a way that no literal does."""


def read_value(text: str, at: int, objects: list[dict], depth: int = 0) -> tuple[object, int]:
    """``(value, end)`` of the literal at ``at``; texts and numbers as written are ``str``, ``True`` and ``False`` are ``bool``.

    Objects that are the value itself or elements of its list are added to ``objects`` as soon as they are complete.
    """
    def token(at: int) -> tuple[str | None, str, int]:
        found = TOKEN.match(text, at)
        if not found or depth > 50:
            raise Broken
        return found.lastgroup, found[found.lastgroup], found.end()

    kind, word, at = token(at)
    if kind == "text":
        try:
            return ast.literal_eval(word), at
        except (SyntaxError, ValueError) as error:
            raise Broken from error
    if kind == "number":
        return word, at
    if kind == "word":
        return {"None": None, "True": True, "False": False}[word], at
    if word not in "[{":
        raise Broken
    close, value = {"[": "]", "{": "}"}[word], [] if word == "[" else {}
    while True:
        kind, word, end = token(at)
        if word == close and kind == "mark":
            break
        if close == "}" and kind != "text":
            raise Broken
        item, at = read_value(text, at, objects if close == "]" and depth == 0 else [], depth + 1)
        if close == "}":
            kind, word, at = token(at)
            if word != ":" or kind != "mark":
                raise Broken
            value[item], at = read_value(text, at, [], depth + 1)
        else:
            value.append(item)
        kind, word, end = token(at)
        if word == "," and kind == "mark":
            at = end
        elif word != close or kind != "mark":
            raise Broken
    if close == "}" and depth <= 1:
        objects.append(value)
    return value, end


def read_objects(text: str | None, kind: type, whole: bool = True) -> list[dict]:
    """The objects of a cell that is a list of them (``kind`` is ``list``) or one object (``dict``).

    With ``whole`` a cell counts only if nothing is missing or follows; otherwise it is read as far as it goes, and
    ``kind`` may be ``object`` for either form.
    """
    objects: list[dict] = []
    if text is None:
        return objects
    try:
        value, end = read_value(text, 0, objects)
    except Broken:
        return [] if whole else objects
    fits = isinstance(value, kind) and (not whole or not text[end:].strip())
    return objects if fits else []


def literal_links(cell: Column, code: str, kind: type, whole: bool = True) -> Column:
    """Code and name of a cell's objects as ``array<struct<code, name>>``; values that are no text or number are null."""
    def read(cells: pd.Series) -> pd.Series:
        said = lambda x: x if isinstance(x, str) else None
        return cells.map(lambda text: [{"code": said(o.get(code)), "name": said(o.get("name"))} for o in read_objects(text, kind, whole)])

    return F.pandas_udf(read, LINKS)(cell)
