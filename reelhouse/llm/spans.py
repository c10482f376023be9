"""Where patterns match in texts, with built-in column functions only.

A span is a struct ``(start, end, kind, found)``; positions count code points and ``end`` is exclusive.
Work grows with the text and, but for a logarithm, with the number of its spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,end:bigint,kind:string,found:string>>"
BLOCK = 512
BEYOND = (1 << 63) - 1


def let(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f(value)``, where the value is computed once however often ``f`` uses it."""
    return F.transform(F.array(value), f)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it; every step doubles how far back a place has looked."""
    def look_back(so_far: Column, stride: Column) -> Column:
        return F.transform(so_far, lambda x, i: F.when(i < stride, x).otherwise(combine(F.get(so_far, i - stride), x)))

    # As many steps as the last place has binary digits.
    steps = lambda v: F.sequence(F.lit(1), F.length(F.bin(F.greatest(F.size(v) - 1, F.lit(0)))))
    return let(values, lambda v: F.aggregate(steps(v), v, lambda so_far, k: look_back(so_far, F.pow(F.lit(2), k - 1).cast("int"))))


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """The leftmost non-overlapping matches of a pattern, in order.

    The lengths of the matches and of the text between them give their positions.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def placed(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda p: (F.length(p["before"]) + F.length(p["found"])).cast("bigint")), lambda a, b: a + b)
        return F.zip_with(pairs, ends, lambda p, end: F.struct(
            (end - F.length(p["found"])).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), p["found"].alias("found")))

    # What follows the last match has no match of its own.
    spans = F.filter(let(pairs, placed), lambda s: s["found"].isNotNull())
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def clear_of(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of the ``others``, in order of their starts.

    Among all spans by start, one is clear if no other span before it ends behind its start
    and none after it starts before its end.
    """
    def clear(every: Column) -> Column:
        reached = running(F.transform(every, lambda x: F.when(x["other"], x["span"]["end"]).otherwise(0)), F.greatest)
        ahead = F.reverse(running(F.reverse(F.transform(
            every, lambda x: F.when(x["other"], x["span"]["start"]).otherwise(BEYOND))), F.least))
        judged = F.zip_with(F.arrays_zip(every.alias("x"), reached.alias("reached")), ahead, lambda p, ahead: F.struct(
            p["x"]["span"].alias("span"),
            (~p["x"]["other"] & (p["reached"] <= p["x"]["span"]["start"]) & (ahead >= p["x"]["span"]["end"])).alias("clear")))
        return F.transform(F.filter(judged, lambda j: j["clear"]), lambda j: j["span"])

    marked = lambda some, other: F.transform(some, lambda s: F.struct(s.alias("span"), F.lit(other).alias("other")))
    both = lambda s: let(others, lambda o: F.when((F.size(s) == 0) | (F.size(o) == 0), s).otherwise(
        let(F.array_sort(F.concat(marked(s, False), marked(o, True))), clear)))
    return let(spans, both)


def blocks_of(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` code points, from which ``cut`` takes parts without reading all before them."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def cut(blocks: Column, low: Column, high: Column) -> Column:
    """The code points from ``low`` up to ``high`` of a text in blocks."""
    first = F.floor(low / BLOCK).cast("int")
    near = F.array_join(F.slice(blocks, first + 1, F.floor(high / BLOCK).cast("int") - first + 1), "")
    return F.substr(near, (low - first * BLOCK + 1).cast("int"), (high - low).cast("int"))


def written(spans: Column, kinds: list[str], by_kind: bool) -> Column:
    """``kind:start:end`` of all spans, comma-joined; by kind as listed and then start, or by start and then kind."""
    rank = lambda s: F.array_position(F.lit(kinds), s["kind"])
    order = lambda s: (rank(s), s["start"]) if by_kind else (s["start"], rank(s))
    keyed = F.transform(spans, lambda s: F.struct(
        order(s)[0].alias("first"), order(s)[1].alias("second"),
        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("said")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["said"]), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """The text with ``<kind>`` in place of each span; of overlapping spans the first names the stretch."""
    def pieces(blocks: Column, spans: Column) -> Column:
        def piece(s: Column, i: Column, reached: Column) -> Column:
            before = F.when(i == 0, F.lit(0).cast("bigint")).otherwise(F.get(reached, i - 1))
            return F.when(s["start"] >= before, F.concat(cut(blocks, before, s["start"]), F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

        return let(running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda reached: F.concat(
            F.array_join(F.transform(spans, lambda s, i: piece(s, i, reached)), ""),
            cut(blocks, F.element_at(reached, -1), F.length(text).cast("bigint"))))

    whole = let(blocks_of(text), lambda blocks: let(F.array_sort(spans), lambda ordered: pieces(blocks, ordered)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
