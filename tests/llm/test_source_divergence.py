"""The divergence report against plain counting in Python, on small made-up documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelhouse.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, rank int"


def plain_report(rows, min_docs: int, top: int) -> set[tuple]:
    """The same report with dictionaries and Python's exact integers."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, holders, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall((text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        groups[None] = sum(groups.values(), Counter())
        shares = {}
        for s, c in groups.items():
            total = sum(c[t] for t in kept)
            shares[s] = {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for s in groups:
            if s is None:
                continue
            pairs = [(-sum(abs(shares[s][t] - shares[o][t]) for t in kept), o) for o in groups if o not in (s, None)]
            terms = [(shares[None][t] - shares[s][t], t) for t in kept if groups[s][t] and shares[s][t] > shares[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, k) for k, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("cells", [source_divergence.BLOCK_CELLS, 20])
def test_report_equals_plain_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)
    draw = np.random.default_rng(1)
    words = ["River", "river", "river,", "stone-river", "Été", "été", "ÉTÉ", "don't", "12", "--", "a.b.a", "😀", "x" * 50_000, "light", "LIGHT!"]
    rows = [(k, " ".join(draw.choice(words, draw.integers(0, 12))), ["en", "de", None][k % 3], [f"s{k % 4}", None][k % 7 == 0], "clash", 1)
            for k in range(120)]
    rows += [(500, None, "en", "quiet", None, None), (501, "", "xx", "one", None, None), (502, "rare", "xx", "two", None, None), rows[3], rows[3]]
    got = source_divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=12, top=4).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_report(rows, 12, 4)
    assert any(r.part == "term" for r in got) and any(r.lang == "xx" and r.value == 0 for r in got)


def test_shares_stay_exact_for_huge_counts(spark):
    n, total, terms = 7 * 10**15 + 3, 9 * 10**17 + 1, 10**6
    row = spark.sql(f"select {n}L n, {total}L total, {terms}L terms")
    got = row.select(source_divergence.share(*(row[c] for c in ("n", "total", "terms")))).first()[0]
    assert got == 1 + 10**9 * (n + 5) // (total + 5 * terms)


def test_no_documents(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
