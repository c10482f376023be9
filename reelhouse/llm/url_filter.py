"""Judge page addresses by a curated list, and by association rules where the list is silent.

The curated rules decide what they cover.  Frequent-pattern growth mines the
combinations of address tokens that go with a block among labelled addresses.  Rules
with enough support and confidence judge the rest; an inverted index from tokens to
rules finds those that an address fulfils.

Labels should come from another source than the curated rules.  Without any, the
curated rules' blocks are the labels and all other addresses count as not blocked, so
what is mined says little about addresses that no curated rule covers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.samples import map_arrow
from reelhouse.tables import read_table

#: ``(verdict, host, path)``; a rule covers its host and all subdomains where the path starts like its own.
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
BLOCKED = "verdict block"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null url or one without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract("url", ADDRESS, k), F.lit(""))
    lower = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumn("path", part(2)).withColumn("host", lower)


def with_rule(addresses: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add the longest fitting ``rule`` and its verdict as ``ruled``, null where none fits."""
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, ruled = F.when(fits, host + path).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    return addresses.withColumn("rule", rule).withColumn("ruled", ruled)


def tokens() -> Column:
    """Distinct tokens of an address: the words of its host and path, each with its part, without numbers."""
    words = lambda part, mark: F.transform(F.filter(F.split(part, "[^a-zA-Z]+"), lambda w: F.length(w) > 0),
                                           lambda w: F.concat(F.lit(mark), F.lower(w)))
    return F.array_distinct(F.concat(words("host", "host "), words("path", "path ")))


def telling_tokens(labelled: DataFrame, min_support: float) -> list[Row]:
    """``(together, n, blocked)`` for the tokens of enough blocked addresses: how many addresses hold them, and how many blocked ones.

    Tokens that occur in exactly the same addresses, like the words of one common path, share a
    row, as the list ``together``.  The support bounds the rows: a hundredth allows at most a
    hundred times the mean number of tokens.
    """
    address = F.xxhash64("tokens", "ruled").cast("decimal(38,0)")
    each = labelled.select(F.explode("tokens").alias("token"), (F.coalesce("ruled", F.lit("")) == "block").cast("long").alias("is_blocked"),
                           address.alias("address"))
    least = min_support * labelled.where(F.size("tokens") > 0).count()
    return (each.groupBy("token").agg(F.count("*").alias("n"), F.sum("is_blocked").alias("blocked"), F.sum("address").alias("addresses"))
            .where((F.col("blocked") > 0) & (F.col("blocked") >= least))
            .groupBy("n", "blocked", "addresses").agg(F.array_sort(F.collect_list("token")).alias("together"))
            .orderBy("together").collect())


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> tuple[dict[str, str], list[frozenset[str]]]:
    """``(name_of, rules)`` from rows with ``tokens`` and ``ruled``: name sets that mean blocking; none contains another.

    ``name_of`` gives tokens that always occur together one name, so any of them fulfils a rule.
    Frequent-pattern growth sees only names that enough blocked addresses hold and that
    are no rule by themselves; no other name can be part of a smallest rule.
    """
    rows = telling_tokens(labelled, min_support)
    name_of = {token: row["together"][0] for row in rows for token in row["together"]}
    alone = {row["together"][0] for row in rows if row["blocked"] >= min_confidence * row["n"]}
    kept = [frozenset([name]) for name in sorted(alone)]
    mixed = sorted({row["together"][0] for row in rows} - alone)
    if len(mixed) < 2:
        return name_of, kept
    names = F.array_intersect("tokens", F.lit(mixed))
    marked = F.when(F.col("ruled") == "block", F.concat(names, F.array(F.lit(BLOCKED)))).otherwise(names)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        labelled.where(F.size("tokens") > 0).select(marked.alias("items")))
    found = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select("antecedent").collect()
    for s in sorted({frozenset(r[0]) for r in found}, key=lambda s: (len(s), sorted(s))):
        if not any(k <= s for k in kept):
            kept.append(s)
    return name_of, kept


def judge_addresses(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, labels: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    Where no curated rule fits, an address is blocked if it has all tokens of a mined rule, else
    allowed; so are null and empty ones.  ``labels`` has ``url`` and a boolean ``blocked``, and
    rules are mined from its rows where that isn't null; without it, from the curated rules' verdicts.
    """
    judged = with_rule(with_address(pages.select("page_id", "url")), rules).withColumn("tokens", tokens())
    labelled = judged if labels is None else (
        with_address(labels.where("blocked is not null")).select(tokens().alias("tokens"), F.when(F.col("blocked"), "block").alias("ruled")))
    name_of, mined = mine_rules(labelled)
    index = defaultdict(list)
    for number, rule in enumerate(mined):
        for name in rule:
            index[name].append(number)
    index = dict(index)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        verdicts = []
        for ruled, words in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist()):
            names = set() if ruled else {name_of[word] for word in words if word in name_of}
            met = Counter(number for name in names for number in index.get(name, ()))
            verdicts.append(ruled or ("block" if any(n == len(mined[k]) for k, n in met.items()) else "allow"))
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(verdicts, pa.string())],
                                         names=["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_arrow(judged, ["page_id", "host", "path", "rule", "ruled", "tokens"], run,
                     f"page_id {kind}, host string, path string, rule string, verdict string")


def addresses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_addresses(read_table(spark, base_dir, "pages"))
