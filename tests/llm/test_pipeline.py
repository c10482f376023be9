"""All stages in a row over small made-up documents: what must go goes, and every clean document stays."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from reelhouse.llm.near_duplicates import keep_one_of_each

WORDS = [a + b for a in "ri sto li gar win let sum pa bri mu".split() for b in "ver ne ght den ter per dge sic land row".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    item = prose(900, 60)
    texts = {k: prose(k, 120) for k in range(40)} | {50: prose(3, 120), 51: prose(4, 120) + " More.", 52: "go " * 300,
                                                     53: f"{prose(53, 40)} {item} {prose(54, 40)}", 54: f"{prose(60, 80)} someone@example.org {prose(61, 40)}"}
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages(spark, corpus):
    docs, kept = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, corpus)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(range(40)) | {54}
    assert set(kept["quality rules"]) == clean | {50, 51, 53}
    assert set(kept["near duplicates"]) == clean | {53}
    assert set(kept["decontamination"]) == set(kept["personal data"]) == clean
    assert "<email>" in kept["personal data"][54] and "example.org" not in kept["personal data"][54]
    packed = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == clean


def test_repeated_ids_lose_no_text_of_their_own(spark):
    rows = [(1, prose(1, 50)), (2, prose(2, 50)), (2, prose(1, 50)), (3, prose(1, 50)), (4, prose(4, 50)), (4, prose(4, 50)), (None, prose(1, 50)), (None, "x")]
    got = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t) for i, t in [*rows[:3], rows[4], *rows[6:]])
