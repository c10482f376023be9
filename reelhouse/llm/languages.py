"""Language identification by prediction by partial matching over bytes.

For each language a context tree holds how often each byte followed the last
three, two, one or no bytes in labelled texts.  A byte that a context has not
seen escapes to the next shorter one, with the escape probability of method C
(the share of distinct followers).  The statistics are frozen before scoring, so
the code length of every byte in every context is known beforehand; a text's
code length under a language is a sum of table entries, and the shortest code
wins.  Only followers that were counted are stored, so the trees grow with the
bounded sample of each language, and no context is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.samples import held_out, map_arrow, sample_ids
from reelhouse.llm.texts import IS_SPACE, slices
from reelhouse.tables import read_table

SAMPLE_PER_LANGUAGE = 2000
UNKNOWN = "und"
BITS = 7
SYMBOLS = 1 << BITS
ORDER = 3


def folded_bytes() -> np.ndarray:
    """A symbol below 128 for each byte: letters in either case alike, one for digits, one for white space, one for signs."""
    out = np.full(256, 28)
    out[IS_SPACE] = 0
    out[48:58] = 27
    out[65:91] = out[97:123] = np.arange(1, 27)
    out[0x80:0xC0] = 29 + np.arange(64) % 32  # accented letters' second bytes differ by 32 between the cases
    out[0xC0:] = 64 + np.arange(64)
    return out.astype(np.uint32)


FOLD = folded_bytes()


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(context, symbol)`` at each byte; a context holds the ``ORDER`` symbols before it, none from another text."""
    symbol = FOLD[data]
    context = np.zeros(len(data), np.uint32)
    for back in range(1, ORDER + 1):
        context[back:] |= symbol[:-back] << np.uint32(BITS * (back - 1)) if back < len(data) else 0
    for at in range(ORDER):
        first = offsets[:-1] + at
        first = first[first < offsets[1:]]
        context[first] &= np.uint32((1 << (BITS * at)) - 1)
    return context, symbol


def follower_counts(docs: DataFrame, languages: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each language the counted ``(context and symbol, count)`` pairs of ``docs``, which have ``text`` and ``lang``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = np.array([languages.index(x) for x in batch.column(1).to_pylist()], np.int64)
            for first, end, data, offsets in slices(batch.column(0)):
                context, symbol = contexts(data, offsets)
                of = np.repeat(index[first:end], np.diff(offsets))
                key, n = np.unique((of << 32) | (context.astype(np.int64) << BITS) | symbol, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["key", "n"])

    counted = docs.select("text", "lang").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    key, n = counted["key"].to_numpy(), counted["n"].to_numpy()
    return [(key[key >> 32 == i] & 0xFFFFFFFF, n[key >> 32 == i]) for i in range(len(languages))]


@dataclass
class ContextTree:
    """Frozen code lengths of one language, in nats, by the number of symbols in the context.

    ``followers[order]`` are sorted contexts with a counted symbol, and ``lengths`` that symbol's code
    lengths; ``known[order]`` are sorted contexts, and ``escapes`` the code lengths of going on to the shorter one.
    """

    followers: list[np.ndarray]
    lengths: list[np.ndarray]
    known: list[np.ndarray]
    escapes: list[np.ndarray]


def grow_tree(key: np.ndarray, n: np.ndarray) -> ContextTree:
    """The context tree of one language's ``(context and symbol, count)`` pairs."""
    tree = ContextTree([], [], [], [])
    for order in range(ORDER + 1):
        followers, place = np.unique(key & ((1 << (BITS * (order + 1))) - 1), return_inverse=True)
        count = np.bincount(place, weights=n, minlength=len(followers))
        known, at, kinds = np.unique(followers >> BITS, return_inverse=True, return_counts=True)
        total = np.bincount(at, weights=count, minlength=len(known)) + kinds
        tree.followers.append(followers)
        tree.lengths.append(np.log(total[at] / count))
        tree.known.append(known)
        tree.escapes.append(np.log(total / kinds))
    return tree


def find(wanted: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(is known, value)`` of each wanted key; 0 for unknown ones."""
    if not len(known):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    ok = known[at] == wanted
    return ok, np.where(ok, values[at], 0.0)


def symbol_lengths(key: np.ndarray, tree: ContextTree) -> np.ndarray:
    """The code length of each symbol after its context; a key holds both."""
    out = np.zeros(len(key))
    left = np.arange(len(key))
    for order in range(ORDER, -1, -1):
        part = key[left] & ((1 << (BITS * (order + 1))) - 1)
        counted, length = find(part, tree.followers[order], tree.lengths[order])
        out[left] += np.where(counted, length, find(part >> BITS, tree.known[order], tree.escapes[order])[1])
        left = left[~counted]
    out[left] += np.log(SYMBOLS)
    return out


def distinct_keys(context: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``(context and symbol)`` keys, and each byte's place among them, without sorting the bytes."""
    seen = np.zeros(SYMBOLS ** ORDER, bool)
    seen[context] = True
    used = np.flatnonzero(seen)
    number = np.zeros(SYMBOLS ** ORDER, np.int32)
    number[used] = np.arange(len(used))
    pair = number[context].astype(np.int64) * SYMBOLS + symbol
    seen = np.zeros(len(used) * SYMBOLS, bool)
    seen[pair] = True
    pairs = np.flatnonzero(seen)
    place = np.zeros(len(seen), np.int32)
    place[pairs] = np.arange(len(pairs))
    return (used[pairs // SYMBOLS] << BITS) | (pairs % SYMBOLS), place[pair]


def code_lengths(data: np.ndarray, offsets: np.ndarray, trees: list[ContextTree]) -> np.ndarray:
    """Each text's code length under each language; 0 for an empty text."""
    out = np.zeros((len(offsets) - 1, len(trees)))
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        key, place = distinct_keys(*contexts(data, offsets))
        for i, tree in enumerate(trees):  # one language at a time, so that memory grows with the texts alone
            out[full, i] = np.add.reduceat(symbol_lengths(key, tree)[place], offsets[full])
    return out


def identify_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``.

    Learns from ``per_language`` labelled documents of each language at most, none of them
    held out.  ``score`` is the posterior probability of the predicted language.  A null text
    or one without a letter gets ``und`` with score 0, and so does every text if no row has
    a language.  Ties go to the language that sorts first.
    """
    spark = docs.sparkSession
    chosen = sample_ids(docs.where(~held_out(F.col("doc_id"))), "lang", per_language).select("doc_id")
    learned = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").where("lang is not null")
    languages = sorted(r[0] for r in learned.select("lang").distinct().collect())
    counted = follower_counts(learned, languages) if languages else []
    trees = spark.sparkContext.broadcast([grow_tree(key, n) for key, n in counted])

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known = batch.column(2).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in slices(batch.column(1)):
            ok = known[first:end] & bool(languages)
            best, score = np.zeros(end - first, np.int64), np.zeros(end - first)
            if languages:
                lengths = code_lengths(data, offsets, trees.value)
                best = lengths.argmin(1)
                score = 1 / np.exp(lengths.min(1, keepdims=True) - lengths).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first),
                 pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, ok)], pa.string()),
                 pa.array(np.where(ok, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    out = map_arrow(rows, rows.columns, predict, f"doc_id {kind}, lang_pred string, score double")
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(read_table(spark, base_dir, "documents"))
