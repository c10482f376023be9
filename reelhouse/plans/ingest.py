"""Ingestion of exports delivered as CSV, and the warehouse built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.warehouse import build_warehouse
from reelhouse.scratch import fresh_location
from reelhouse.sources.csv import parse_csv_lines
from reelhouse.tables import METADATA_CSV, read_table


def read_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, METADATA_CSV)


def build_warehouse_from_csv(lines: DataFrame, target: str) -> DataFrame:
    """Parse every delivered file (RFC 4180) and build the seven tables at ``target``."""
    return build_warehouse(parse_csv_lines(lines, rfc4180=True), target)


# Jobs over a folder of input tables -----------------------------------------

def csv_ingest_rfc4180_job(spark, base_dir):
    return parse_csv_lines(read_csv_lines(spark, base_dir), rfc4180=True)


def csv_ingest_default_job(spark, base_dir):
    return parse_csv_lines(read_csv_lines(spark, base_dir), rfc4180=False)


def build_warehouse_from_csv_job(spark, base_dir):
    return build_warehouse_from_csv(read_csv_lines(spark, base_dir), fresh_location(spark, "warehouse"))
