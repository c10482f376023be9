"""Turn raw documents into training sequences, stage by stage.

Every stage reads what the one before it kept, from Parquet, so a failed run costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.decontaminate import keep_clean
from reelhouse.llm.near_duplicates import keep_one_of_each
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.personal_data import redact_personal_data
from reelhouse.llm.quality import keep_good
from reelhouse.intermediate import stored
from reelhouse.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive texts and those unlike trusted text."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders for personal data."""
    return redact_personal_data(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts' token ids into sequences; the tokenizer lies in the folder that ``TOKENIZER_DIR`` names."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality rules", quality_stage), ("near duplicates", near_duplicate_stage), ("decontamination", decontamination_stage),
          ("personal data", personal_data_stage), ("packing", packing_stage)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
