"""Find secrets: fixed patterns, and tokens that look random to character Markov models.

Two Markov models give the probability of each character after the one before:
one of random strings, one of ordinary words and identifiers.  Both are counted
from labelled samples.  A long token whose log-likelihood ratio favours the
random model is a secret even without a keyword beside it.  Everything runs in
built-in column functions.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.spans import clear_of, count_kind, find_spans, written
from reelhouse.tables import read_table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
MIN_ASSIGNED = 6
KINDS = ["assign", "access", "hex", "random"]

#: Tokens that the Markov models judge.
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
SAMPLE_TEXTS = 2000
MIN_RATIO = 10.0


def labelled_samples(docs: DataFrame, most_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """``(token, random)``: words of up to ``most_texts`` documents, and as many texts' digests as random strings.

    The texts' words are also joined to identifiers, as in ``some_words_17``, ``SomeWords``, ``SOME_WORDS``
    and ``/some/words``.  Long numbers and ruled lines such as ``-----`` or ``-=-=-`` are ordinary too.
    """
    chosen = docs.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts).distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    words = F.filter(F.array_distinct(F.split("text", "[^A-Za-z0-9_]+")), lambda w: F.length(w) >= 6)
    number = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3000).cast("string")
    identifiers = F.array(*[F.concat_ws(sign, F.slice("words", k * 3 + 1, 3), number) for k, sign in enumerate("_-/=+")])
    digest = F.sha2(F.col("doc_id").cast("string"), 512)
    long_number = F.concat(*[F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(f" {k}")).cast("binary")).cast("string") for k in range(3)])
    lines = F.array(*[F.repeat(F.lit(a + b), 10) for a in "+/_=-" for b in "+/_=-"])
    few = F.slice("words", 1, 12)
    named = F.array(F.array_join(F.transform(few, F.initcap), ""), F.upper(F.array_join(few, "_")), F.concat(F.lit("/"), F.array_join(few, "/")))
    return texts.withColumn("words", words).select(
        F.explode(F.concat("words", identifiers, named, F.array(long_number), lines)).alias("token"), F.lit(False).alias("random")).unionByName(
        texts.select(F.explode(F.array(F.rtrim(F.base64(F.unhex(digest)), F.lit("=")), digest)).alias("token"), F.lit(True).alias("random")))


def place(character: Column) -> Column:
    """1 to 67 for the characters of ``ALPHABET``, else 0."""
    return F.instr(F.lit(ALPHABET), character)


def train_ratio(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio, random to ordinary, of each character after each other one, row by row."""
    letters = F.split("token", "")
    pairs = F.arrays_zip(letters.alias("a"), F.slice(letters, F.lit(2), F.greatest(F.size(letters) - 1, F.lit(0))).alias("b"))
    counted = (samples.select("random", F.explode(pairs).alias("p")).where("p.b is not null and p.b != ''")
               .groupBy("random", place(F.col("p.a")).alias("a"), place(F.col("p.b")).alias("b")).count().collect())
    size = len(ALPHABET) + 1
    counts = {r: [[0.5] * size for _ in range(size)] for r in (True, False)}
    for row in counted:  # at most 2 * size * size rows
        counts[row["random"]][row["a"]][row["b"]] += row["count"]
    return [math.log(counts[True][a][b] / sum(counts[True][a])) - math.log(counts[False][a][b] / sum(counts[False][a]))
            for a in range(size) for b in range(size)]


def likelihood_ratio(token: Column, ratio: list[float]) -> Column:
    """The log-likelihood ratio of a whole token."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratio)), ",").cast("array<double>")
    places = F.transform(F.split(token, ""), place)
    steps = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1),
                       lambda a, b: F.get(table, a * (len(ALPHABET) + 1) + b))
    return F.aggregate(steps, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))


def find_secrets(docs: DataFrame, ratio: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with two more columns: ``base``, the spans of the fixed patterns, and ``spans``, those and the models'.

    Overlapping spans of different patterns all stay; a model's span never overlaps a
    pattern's.  A null or empty text has no spans.  Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(find_spans(text, ASSIGN, "assign"),
                        lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= MIN_ASSIGNED)
    random = F.filter(find_spans(text, TOKEN, "random"), lambda s: likelihood_ratio(s["found"], ratio) >= min_ratio)
    return (docs.withColumn("base", F.concat(assigned, find_spans(text, ACCESS, "access"), find_spans(text, HEX, "hex")))
            .withColumn("spans", F.concat("base", clear_of(random, F.col("base")))))


def secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document: counts, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_ratio(labelled_samples(docs)))
    base, every = F.col("base"), F.col("spans")
    return found.select("doc_id", *[count_kind(base, k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(written(base, KINDS, by_kind=False), 256).alias("base_sha256"),
                        written(every, KINDS, by_kind=False).alias("spans"))
