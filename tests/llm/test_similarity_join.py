"""The similarity join against comparing all pairs, on small made-up texts."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from reelhouse.llm import similarity_join
from reelhouse.llm.texts import mix

SCHEMA = "doc_id long, text string, node string, n int, label int"


def plain_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """``doc_id: (set size, least id that links reach)`` by comparing all pairs."""
    words = {d: (t or "").lower().split() for d, t in texts.items()}
    sets = {d: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for d, w in words.items()}
    group = {d: {d} for d in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 90 * len(sets[a] | sets[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            group.update(dict.fromkeys(group[b], group[a]))
    return {d: (len(sets[d]), min(g)) for d, g in group.items()}


def made_up_texts() -> dict[int, str | None]:
    """Odd texts, and families of variants around the threshold, of short and long texts."""
    draw = np.random.default_rng(8)
    texts = [None, "", " \t", "One", "one", "two words", "x" * 100_000, "go " * 50, "😀 ünï 😀 b"]
    for size, n in [(6, 10), (12, 40), (23, 60), (60, 80), (400, 20), (3000, 6)]:
        base = [f"w{draw.integers(0, 500)}" for _ in range(size)]
        for _ in range(n):
            words = list(base)
            for place in draw.choice(size, draw.integers(0, max(2, size // 40 + 2)), replace=False):
                words[place] = f"v{draw.integers(0, 3)}"
            texts.append(" ".join(words[draw.integers(0, 2):]))
    return dict(enumerate(texts))


@pytest.mark.parametrize("block_size", [2000, similarity_join.BLOCK_SIZE])
def test_components_equal_all_pairs(spark, block_size):
    texts = made_up_texts()
    rows = [(d, t, "clash", 1, None) for d, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[12], (None, texts[12], None, None, None)], SCHEMA).repartition(4)
    got = {tuple(r) for r in similarity_join.similar_documents(docs, block_size=block_size).collect()}
    want = plain_components(texts)
    assert 20 < len({c for _, c in want.values()}) < len(texts) - 20
    assert got == {(d, *x) for d, x in want.items()} | {(None, want[12][0], None)}


def test_similar_sets_always_share_a_key():
    draw = np.random.default_rng(9)
    for size in [*range(10, 40), 100, 700]:
        for _ in range(60):
            most = size * 10 // 100  # so many tokens fewer still give 0.9
            whole = np.unique(mix(draw.integers(1, 2**62, size).astype(np.uint64)))
            part = np.delete(whole, draw.choice(len(whole), most, replace=False))
            sets, keys = similarity_join.interval_keys(np.concatenate([whole, part]), np.array([0, len(whole), len(whole) + len(part)]), 90)
            assert set(keys[sets == 0].tolist()) & set(keys[sets == 1].tolist())


def test_searches_equal_plain_overlaps():
    draw = np.random.default_rng(10)
    sets = [np.unique(draw.integers(0, 40, draw.integers(1, 40))) for _ in range(300)]
    index = similarity_join.Index(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])]))
    wanted = draw.random(300) < 0.8
    for percent in (30, 60, 90):
        for query in sets[:60]:
            both = np.array([len(np.intersect1d(query, x)) for x in sets])
            size = np.array([len(x) for x in sets]) + len(query) - both
            assert index.search(query, percent, wanted).tolist() == np.flatnonzero(wanted & (both * 100 >= size * percent)).tolist()


def test_no_documents(spark):
    assert similarity_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
