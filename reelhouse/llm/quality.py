"""Quality rules: repetition rules, and a likelihood ratio of trusted text against the whole corpus.

Every text is turned into hashed byte n-grams.  Two multinomials over the
hash buckets are counted: one over all documents, one over all documents
labelled as good.  A document's score is the mean over its n-grams of
``log(p_trusted / p_corpus)``, so long and short texts compare.  The threshold
is read off the scores of all labelled documents once and then holds for every
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.intermediate import maybe_in
from reelhouse.llm.samples import map_arrow
from reelhouse.llm.texts import IS_SPACE, find_words, hash_ranges, slices, windows
from reelhouse.tables import read_table

NGRAM = 4
BUCKETS = 1 << 14
SCORE_STEPS = 4096
KEEP_WEIGHT = 20
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram at each byte; letters count alike in either case."""
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    if len(data) < NGRAM:
        return np.zeros(0, np.int64)
    n = len(data) - NGRAM + 1
    key = np.zeros(n, np.uint32)
    for k in range(NGRAM):
        key = (key << np.uint32(8)) | folded[k:k + n]
    return ((key * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)


def within(offsets: np.ndarray, n: int) -> np.ndarray:
    """True at the positions whose n-gram lies in one text."""
    ok = np.ones(n, bool)
    for back in range(1, NGRAM):
        at = offsets[1:-1] - back
        ok[at[(at >= 0) & (at < n)]] = False
    return ok


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """N-gram counts per bucket over the only column of ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                keys = buckets(data)
                total += np.bincount(keys[within(offsets, len(keys))], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    out = np.zeros(BUCKETS)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():  # BUCKETS rows at most
        out[bucket] = n
    return out


def log_ratio(corpus: np.ndarray, trusted: np.ndarray, prior: float = 50.0) -> np.ndarray:
    """``log(p_trusted / p_corpus)`` per bucket; the trusted counts are smoothed towards the corpus."""
    raw = (corpus + 0.5) / (corpus + 0.5).sum()
    good = (trusted + prior * len(raw) * raw) / (trusted.sum() + prior * len(raw))
    return np.log(good / raw)


def scores(data: np.ndarray, offsets: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """The mean log ratio over each text's n-grams; 0 for a text without any."""
    keys = buckets(data)
    value = np.zeros(len(data) + 1)
    keep = within(offsets, len(keys))
    value[1:len(keys) + 1] = np.cumsum(ratio[keys] * keep)
    value[len(keys) + 1:] = value[len(keys)]
    n = np.maximum(np.diff(offsets) - NGRAM + 1, 0)
    return np.where(n > 0, (value[offsets[1:]] - value[offsets[:-1]]) / np.maximum(n, 1), 0.0)


def repeated_words(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, how many of its words lie in a window of words that the text holds twice or more."""
    at, keys = windows(hashes, counts, REPEAT_WINDOW)
    doc = np.repeat(np.arange(len(counts)), counts)
    keys = keys ^ (doc[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(hashes) + 1, np.int64)
    cover[at[twice]] += 1
    cover[at[twice] + REPEAT_WINDOW] -= 1
    inside = np.cumsum(cover)[:-1] > 0
    return np.bincount(doc[inside], minlength=len(counts))


def repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def statistics(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For each slice of texts its rows, bytes, offsets, and the five columns of ``STATISTICS``."""
    for first, end, data, offsets in slices(texts):
        starts, ends, counts = find_words(data, offsets)
        total = lambda flags, at=offsets: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
        chars = total(~IS_SPACE[data] & ((data & 0xC0) != 0x80))
        lines = np.array([repeated_lines(x) for x in texts.slice(first, end - first).to_pylist()])
        yield first, end, data, offsets, [counts, chars, total(IS_SYMBOL[data]), lines,
                                          repeated_words(hash_ranges(data, starts, ends), counts)]


def verdict(columns: list[np.ndarray], data: np.ndarray, offsets: np.ndarray, ratio: np.ndarray,
            threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(failed the repetition rules, score, kept)`` of each text, from its statistics and bytes."""
    words, repeats = columns[0], columns[4]
    failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
    score = scores(data, offsets, ratio)
    return failed, score, ~failed & (score >= threshold)


def score_documents(docs: DataFrame, ratio: np.ndarray, threshold: float) -> DataFrame:
    """``(doc_id, <STATISTICS>, base_failed, score, kept)`` for every row of ``docs``; a null text has no words."""
    def judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, end, data, offsets, columns in statistics(batch.column(1)):
            failed, score, kept = verdict(columns, data, offsets, ratio, threshold)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), *(pa.array(c.astype(np.int64)) for c in columns),
                 pa.array(failed), pa.array(score), pa.array(kept)],
                names=["doc_id", *"abcde", "base_failed", "score", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs, ["doc_id", "text"], judge,
                     f"doc_id {kind}, {STATISTICS}, base_failed boolean, score double, kept boolean")


def best_threshold(low: np.ndarray, high: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score that best separates good from bad documents; losing a share of good ones weighs ``KEEP_WEIGHT`` times.

    The documents come in ascending steps of scores, each with its lowest and highest score and its numbers of good and bad
    ones.  The threshold lies halfway between two steps.  Without documents of both kinds everything passes.
    """
    if not good.sum() or not bad.sum():
        return -np.inf
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    caught = np.concatenate([[0], np.cumsum(bad)]) / bad.sum()
    cut = int(np.argmax(caught - KEEP_WEIGHT * lost))
    return -np.inf if cut == 0 else float(high[cut - 1] + (low[cut] if cut < len(low) else high[-1])) / 2


def train_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """The log ratio of every bucket, and the threshold.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  All documents and all labels count.  Only texts of documents
    labelled as good are shuffled.  Without labels every score passes.
    """
    known = (labels.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "quality").dropna()
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    good = known.where("quality = 1")
    trusted = ngram_counts(maybe_in(docs.select("doc_id", "text"), good, ["doc_id"]).join(good, "doc_id").select("text"))
    ratio = log_ratio(ngram_counts(docs.select("text")), trusted) if trusted.any() else np.zeros(BUCKETS)
    scored = score_documents(maybe_in(docs.select("doc_id", "text"), known, ["doc_id"]), ratio, -np.inf).where("not base_failed")
    # Scores are means of bounded logarithms, so they fall into a bounded number of steps.
    steps = (scored.select("doc_id", "score").join(known, "doc_id").groupBy(F.floor(F.col("score") * SCORE_STEPS).alias("step"))
             .agg(F.min("score"), F.max("score"), F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") != 1)).collect())
    if not steps:
        return ratio, -np.inf
    return ratio, best_threshold(*np.array([r[1:] for r in sorted(steps)], float).T)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document by the repetition rules and the likelihood ratio; see ``score_documents``.

    A null or empty text has no words and fails.  Repeated rows are judged alike.
    """
    return score_documents(docs, *train_quality(docs, labels))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    ratio, threshold = train_quality(docs, labels)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                kept = [verdict(columns, data, offsets, ratio, threshold)[2]
                        for _, _, data, offsets, columns in statistics(batch.column(place))]
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its repetition statistics and whether it is kept."""
    return judge_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
