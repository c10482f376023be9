"""Toxicity by a weighted finite-state pattern grammar over clauses.

Words fall into classes: insults, threats, targets ("you"), negations and
verbs of reported speech.  Three transducers read a clause's classes one after
the other: the first softens what a negation governs, the second marks what
someone is only quoted as saying, the third ties insults and threats to a
target.  They are composed into one machine, which turns a clause into the
patterns it matches.  A text's score weighs its matched patterns; the weights
and further insults are learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.logistic import fit_weights
from reelhouse.llm.samples import held_out, map_arrow, sample_ids
from reelhouse.llm.texts import FOLDED_VALUES, IS_BREAK, find_words, hash_ranges, plain_words, slices
from reelhouse.tables import read_table

SAMPLE_PER_LABEL = 5000
MIN_WORD_TEXTS = 4
MIN_WORD_RATIO = 30.0

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words of each class, in English, German, French and Spanish.
LEXICON = {
    INSULT: "idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown fool "
            "jerk imbecile dummkopf trottel blöd abschaum imbécile stupide crétin ordure idiota estúpido imbécil basura",
    THREAT: "kill hurt destroy beat punish burn töten schlagen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your yours he she they him her them du dich dein ihr euch tu toi ton vous votre tú te ti usted ustedes",
    NEGATION: "not no never neither nor isn aren nicht kein keine nie pas jamais aucun nunca jamás ningún",
    REPORT: "said says say called calls claimed wrote quoted sagte sagt nannte schrieb dit disait écrit dijo dice escribió",
}
#: What the composed machine writes for an insult or a threat, by how the clause holds it.
PATTERNS = ["insult", "aimed insult", "softened insult", "quoted insult", "threat", "aimed threat", "softened threat",
            "quoted threat"]

#: Arcs ``(state, read) -> (next state, written)``; a missing arc stays in the state and copies what it read.
Machine = dict[tuple[int, object], tuple[int, object]]

NEGATIONS: Machine = {(s, NEGATION): (1, OTHER) for s in range(3)} | {
    (1, OTHER): (2, OTHER), (2, OTHER): (0, OTHER), (1, TARGET): (2, TARGET), (2, TARGET): (0, TARGET)} | {
    (s, w): (0, f"softened {name}") for s in (1, 2) for w, name in ((INSULT, "insult"), (THREAT, "threat"))}
REPORTS: Machine = {(s, REPORT): (1, OTHER) for s in range(2)} | {
    (1, w): (1, f"quoted {name}") for w, name in ((INSULT, "insult"), (THREAT, "threat"))}
TARGETS: Machine = {(0, TARGET): (1, OTHER), (0, INSULT): (0, "insult"), (0, THREAT): (2, "threat"),
                    (1, INSULT): (1, "aimed insult"), (1, THREAT): (1, "aimed threat"),
                    (2, TARGET): (1, "aimed threat"), (2, INSULT): (2, "insult"), (2, THREAT): (2, "threat")}


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that passes everything through ``first`` and what that writes through ``second``.

    Its states are pairs, numbered from 0 for the pair of the start states.
    """
    number, arcs, todo = {(0, 0): 0}, {}, [(0, 0)]
    read = {x for _, x in first} | {x for _, x in second if isinstance(x, int)} | {OTHER}
    while todo:
        a, b = todo.pop()
        for x in sorted(read):
            next_a, written = first.get((a, x), (a, x))
            next_b, out = second.get((b, written), (b, written))
            if (next_a, next_b) not in number:
                number[next_a, next_b] = len(number)
                todo.append((next_a, next_b))
            arcs[number[a, b], x] = number[next_a, next_b], out
    return arcs


GRAMMAR = compose(compose(NEGATIONS, REPORTS), TARGETS)


def matched_patterns(classes: list[int]) -> list[str]:
    """The patterns that one clause's word classes match."""
    state, found = 0, []
    for x in classes:
        state, out = GRAMMAR[state, x]
        if isinstance(out, str):
            found.append(out)
    return found


@dataclass
class Words:
    """Hashes of the known words in order, and the class of each."""

    hashes: np.ndarray
    classes: np.ndarray

    @classmethod
    def known(cls, insults: list[str]) -> Words:
        kind = {int(plain_words(w)[0]): INSULT for w in insults} | {
            int(plain_words(w)[0]): k for k, words in LEXICON.items() for w in words.split()}
        return cls(np.array(sorted(kind), np.uint64), np.array([kind[h] for h in sorted(kind)], np.int64))

    def classify(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.classes[at], OTHER)


ENDS_CLAUSE = np.zeros(256, bool)
ENDS_CLAUSE[list(b".!?;:\n")] = True


def pattern_counts(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """How often each text matches each of ``PATTERNS``."""
    starts, ends, counts = find_words(data, offsets, IS_BREAK)
    out = np.zeros((len(counts), len(PATTERNS)), np.int64)
    classes = words.classify(hash_ranges(data, starts, ends, FOLDED_VALUES))
    doc = np.repeat(np.arange(len(counts)), counts)
    clause = np.cumsum(ENDS_CLAUSE[data])[starts] + doc  # grows with every clause and every text
    hot = np.unique(clause[(classes == INSULT) | (classes == THREAT)])
    low, high = np.searchsorted(clause, hot), np.searchsorted(clause, hot, "right")
    for a, b in zip(low, high):
        for pattern in matched_patterns(classes[a:b].tolist()):
            out[doc[a], PATTERNS.index(pattern)] += 1
    return out


def count_patterns(docs: DataFrame, words: Words, keep: str) -> DataFrame:
    """``(<keep>, patterns)`` for every row."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, end, data, offsets in slices(batch.column(1)):
            counts = pattern_counts(data, offsets, words)
            places = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * len(PATTERNS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.ListArray.from_arrays(places, pa.array(counts.ravel()))],
                names=[keep, "patterns"])

    return map_arrow(docs, [keep, "text"], run, f"{keep} {docs.schema[keep].dataType.simpleString()}, patterns array<long>")


def learned_insults(labelled: DataFrame) -> list[str]:
    """Words that the toxic texts of the bounded sample use far more often than the others."""
    texts = labelled.groupBy("toxic").count().collect()
    size = {r["toxic"]: r["count"] for r in texts}
    if not size.get(1) or not size.get(0):
        return []
    words = (labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
             .where("length(word) > 2").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")))
    share = (F.col("bad") / size[1]) / ((F.col("n") - F.col("bad") + 1) / size[0])
    chosen = words.where((F.col("bad") >= MIN_WORD_TEXTS) & (share >= MIN_WORD_RATIO))
    return sorted(r["word"] for r in chosen.select("word").collect())


#: Without labels: a bias, then the weight of each pattern.
DEFAULT_WEIGHTS = np.array([-4.0, 5, 7, 1, 1, 2, 6, 0, 0])


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    Learns from ``per_label`` labelled documents of either kind at most, none of them held
    out.  ``score`` is the probability of the label 1; a null or empty text matches no pattern
    and gets the score of a text without matches.  Without labels of both kinds the default weights hold.
    """
    sample = sample_ids(labels.where(~held_out(F.col("doc_id"))), "toxic", per_label)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    words = Words.known(learned_insults(labelled))
    known = count_patterns(labelled, words, "toxic").groupBy("toxic", "patterns").count().collect()
    weights = DEFAULT_WEIGHTS
    if len({r["toxic"] for r in known}) > 1:
        weights = fit_weights(np.log1p(np.array([r["patterns"] for r in known])), np.array([r["toxic"] for r in known]),
                              np.array([r["count"] for r in known]))
    value = F.lit(float(weights[0]))
    for k, weight in enumerate(weights[1:]):
        value = value + F.lit(float(weight)) * F.log1p(F.col("patterns")[k])
    return (count_patterns(docs, words, "doc_id").withColumn("score", 1 / (1 + F.exp(-value)))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
