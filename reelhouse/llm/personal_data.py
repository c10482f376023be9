"""Find personal data: fixed patterns, and looser spans judged by weak supervision.

Loose patterns propose spans that may be personal: account numbers, local phone
numbers, national ids and titled names.  Labelers vote on each of them: one by
the exact form, one by small gazetteers, one by the words before it, one by what
it is glued to.  Expectation-maximisation estimates how reliable each labeler
is, without any labelled text, and gives every combination of votes a
probability.  A classifier over span features is fitted to these and takes the
final decision.  Texts are read by built-in column functions only; what reaches
the driver are counts of vote combinations.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.logistic import fit_weights
from reelhouse.llm.spans import blocks_of, clear_of, count_kind, cut, find_spans, let, redact, written
from reelhouse.tables import read_table

EMAIL_PART = "[A-Za-z0-9._%+-]"
#: A local part starts where no such character precedes it, or right after the last match.
EMAIL = rf"(?:\G|(?<!{EMAIL_PART})){EMAIL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
IP_VALID = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE_KINDS = ["email", "ip", "card", "phone"]

#: Honorifics before a name, in English, German, French and Spanish.
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Mme|Señor|Señora|Sr|Sra"
LOOSE = {
    "account": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){10,29}+(?![0-9])",
    "local_phone": r"(?<![0-9])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "name": rf"(?<![\p{{L}}])(?:{TITLES})\.?\x20\p{{Lu}}[\p{{L}}'-]++(?:\x20\p{{Lu}}[\p{{L}}'-]++)?",
}
KINDS = BASE_KINDS + list(LOOSE)

#: Words before a span that speak for or against personal data.
CUES = ("card|account|phone|tel|call|mobile|contact|ssn|name|iban|customer|patient|konto|karte|telefon|kunde|nummer|"
        "carte|compte|téléphone|client|nom|tarjeta|cuenta|teléfono|cliente|nombre")
COUNTER_CUES = "isbn|issn|version|page|order|invoice|doi|seite|bestellung|commande|página|pedido|figure|table"
#: First digits of payment cards; other gazetteers are the titles and the area codes that are never given out.
ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6011|65"
LABELERS = ["form", "gazetteer", "context", "neighbours"]
CONTEXT = 30
EM_STEPS = 100


def digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check of payment card numbers, for a column of digits."""
    figures = F.transform(F.split(F.reverse(number), ""), lambda c: c.cast("int"))
    summed = F.aggregate(F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))),
                         F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))
    return summed % 10 == 0


def base_spans(text: Column) -> Column:
    """Emails, addresses with parts up to 255, card numbers with a right check digit, international phone numbers."""
    many = lambda s: F.length(digits(s["found"]))
    return F.concat(
        find_spans(text, EMAIL, "email"),
        F.filter(find_spans(text, IP, "ip"), lambda s: s["found"].rlike(IP_VALID)),
        F.filter(find_spans(text, CARD, "card"), lambda s: many(s).between(13, 19) & passes_luhn(digits(s["found"]))),
        F.filter(find_spans(text, PHONE, "phone"), lambda s: many(s).between(9, 15)))


def vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def with_votes(text: Column, spans: Column) -> Column:
    """The spans with the labelers' votes (1 personal, -1 not, 0 no opinion) and a feature, the length in steps of four."""
    def judge(blocks: Column, s: Column) -> Column:
        found = s["found"]
        before = F.lower(cut(blocks, F.greatest(s["start"] - CONTEXT, F.lit(0)), s["start"]))
        after = cut(blocks, s["end"], s["end"] + 1)
        number, is_name = digits(found), s["kind"] == "name"
        form = vote(is_name | F.length(number).isin(9, 10, 16) | passes_luhn(number), number.rlike(r"^([0-9])\1*$"))
        known = vote(is_name | ((s["kind"] == "account") & number.rlike(f"^(?:{ISSUERS})")), number.rlike("^(?:000|666)"))
        context = vote(before.rlike(rf"(?<!\p{{L}})(?:{CUES})"), before.rlike(rf"(?<!\p{{L}})(?:{COUNTER_CUES})"))
        glued = before.rlike(r"[\p{L}0-9_/=#.-]$") | after.rlike(r"[\p{L}0-9_/=]")
        return F.struct(s["start"], s["end"], s["kind"], s["found"], F.array(form, known, context, vote(~glued, glued)).alias("votes"),
                        F.least(F.floor(F.length(found) / 4), F.lit(7)).cast("int").alias("size"))

    # Only texts with spans are cut into blocks.
    return let(spans, lambda spans: let(F.when(F.size(spans) > 0, blocks_of(text)),
                                        lambda blocks: F.transform(spans, lambda s: judge(blocks, s))))


def reliabilities(votes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(posterior, rates)`` by expectation-maximisation over distinct vote rows with multiplicities ``n``.

    ``rates[y, k, v + 1]`` is how often labeler ``k`` votes ``v`` on spans of class ``y``.  The
    first guess is the mean vote.  A weak prior holds that labelers are right more often than wrong.
    """
    prior = np.array([[3.0, 2, 1], [1, 2, 3]])[:, None, :].repeat(votes.shape[1], 1)
    posterior = 1 / (1 + np.exp(-2.0 * votes.sum(1)))
    for _ in range(EM_STEPS):
        weight = np.stack([(1 - posterior) * n, posterior * n])
        rates = prior + np.stack([(weight[:, :, None] * (votes == v)).sum(1) for v in (-1, 0, 1)], 2)
        rates /= rates.sum(2, keepdims=True)
        share = (weight.sum(1) + 1) / (n.sum() + 2)
        log = np.log(share)[:, None] + sum(np.log(rates[:, k, votes[:, k] + 1]) for k in range(votes.shape[1]))
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        if np.abs(new - posterior).max() < 1e-9:
            break
        posterior = new
    return posterior, rates


def features(kind: str, size: int, votes: list[int]) -> list[float]:
    return [float(kind == k) for k in LOOSE] + [size / 8.0] + [float(v == s) for v, s in product(votes, (1, -1))]


def train_classifier(docs: DataFrame) -> np.ndarray:
    """Weights of the span classifier, learned from the votes on all spans that the loose patterns find in ``docs``."""
    rows = (propose(docs).select(F.explode("proposed").alias("s"))
            .groupBy("s.kind", "s.size", "s.votes").count().collect())  # 4 * 8 * 3**4 rows at most
    if not rows:
        return np.zeros(len(features("", 0, [0] * len(LABELERS))) + 1)
    # Vote combinations that these texts lack count once, at what the labelers' estimated reliabilities make of them.
    spare = [("", 4, list(votes)) for votes in product((-1, 0, 1), repeat=len(LABELERS))]
    known = [(r["kind"], r["size"], r["votes"]) for r in rows] + spare
    n = np.array([r["count"] for r in rows] + [0] * len(spare))
    posterior, _ = reliabilities(np.array([votes for _, _, votes in known]), n)
    return fit_weights(np.array([features(*k) for k in known]), posterior, np.maximum(n, 1))


def propose(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``, the fixed patterns' spans, and ``proposed``, the loose ones clear of them, with votes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    loose = F.concat(*[find_spans(text, p, k) for k, p in LOOSE.items()])
    return (docs.withColumn("base", base_spans(text)).withColumn("proposed", clear_of(loose, F.col("base")))
            .withColumn("proposed", with_votes(text, F.col("proposed"))))


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``base``, the fixed patterns' spans, and ``spans``, those and the accepted loose ones.

    Spans of different patterns may overlap; a loose one never overlaps a fixed one.  A null or
    empty text has no spans.  Columns of these names are replaced.
    """
    w = [float(x) for x in weights]

    def score(s: Column) -> Column:
        total = F.lit(w[0]) + F.lit(w[1 + len(LOOSE)]) * s["size"] / 8.0
        for k, kind in enumerate(LOOSE):
            total = total + F.when(s["kind"] == kind, w[1 + k]).otherwise(0.0)
        for k, (labeler, v) in enumerate(product(range(len(LABELERS)), (1, -1))):
            total = total + F.when(s["votes"][labeler] == v, w[2 + len(LOOSE) + k]).otherwise(0.0)
        return total

    accepted = F.transform(F.filter("proposed", lambda s: score(s) > 0),
                           lambda s: F.struct(s["start"], s["end"], s["kind"], s["found"]))
    return propose(docs).withColumn("spans", F.concat("base", accepted)).drop("proposed")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the kind in place of each span, as in ``<email>``; a column ``n_chars`` is counted anew."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = find_personal_data(rows, train_classifier(rows)).withColumn("text", redact(F.col("text"), F.col("spans")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return found.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personal data of every document: counts, a digest of the fixed patterns' spans, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_classifier(docs))
    return found.select("doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(written(F.col("base"), KINDS, by_kind=True), 256).alias("base_sha256"),
                        written(F.col("spans"), KINDS, by_kind=True).alias("spans"))
