"""Parsing of list cells such as ``[{'id': 18, 'name': 'Drama'}]``.

A cell is first parsed as a JSON array of element texts, then each element is
parsed on its own.  Parsing in two steps keeps the objects of a list that also
holds a scalar (``[7, {...}]``) and yields nothing for a bare object, which a
single typed ``from_json`` would not.  Spark's JSON reader accepts single- and
double-quoted strings; a cell holding ``None``, a ``\\x`` escape, a leading-zero
number or truncated text is not an array and yields no elements.  Whether text
may follow the array depends on the table that is built.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field of each list's elements that holds the element code.
LIST_CODE_FIELDS = {
    "genres": "id",
    "production_companies": "id",
    "production_countries": "iso_3166_1",
}


def list_array(cell: Column, text_after: bool = False) -> Column:
    """The cell as an array of element texts, or null when it is not an array as a whole.

    With ``text_after``, text after the array is ignored, as Spark's JSON reader does by stopping at the end of the
    first value.  Otherwise such text breaks one of two wrappings: as the only element of an array, or as the
    only field of an object.  A cell whose first closing bracket is its last character needs no such test.
    """
    array = F.from_json(cell, "array<string>")
    if text_after:
        return array
    ends = F.instr(cell, "]") == F.length(cell)
    alone = F.size(F.from_json(F.concat(F.lit("["), cell, F.lit("]")), "array<string>")) == 1
    field = F.from_json(F.concat(F.lit('{"v":'), cell, F.lit("}")), "v string")["v"].isNotNull()
    return F.when(ends | (alone & field), array)


def list_elements(cell: Column, code_field: str, text_after: bool = False) -> Column:
    """Object elements of a list cell as ``array<struct<code, name>>``.

    Non-object elements are skipped.  Objects give their exact-case fields as
    text (numbers keep their literal text) and missing fields as null.
    ``text_after`` is that of ``list_array``.
    """
    schema = T.StructType([
        T.StructField(code_field, T.StringType(), True),
        T.StructField("name", T.StringType(), True),
    ])
    texts = list_array(cell, text_after)
    # A string element may hold the text of an object; only then is the kind of each element parsed too.
    kinds = F.from_json(cell, "array<variant>")
    typed = F.zip_with(texts, kinds, lambda e, kind: F.when(F.schema_of_variant(kind).startswith("OBJECT"), e))
    quoted_brace = cell.rlike(r"""["'](\s|\\.)*(\{|\\u007[bB])""")
    objects = F.filter(F.when(quoted_brace, F.coalesce(typed, texts)).otherwise(texts), lambda e: e.startswith("{"))
    return F.transform(
        objects,
        lambda e: F.from_json(e, schema),
    ).cast(T.ArrayType(T.StructType([
        T.StructField("code", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
    ])))
