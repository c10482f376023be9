"""reelhouse: a Spark-native film metadata warehouse.

Raw film metadata (text columns whose cells hold JSON-like lists) is normalised
into seven tables -- movies, three bridges and three dimensions -- stored as
Parquet, kept current from a change feed, and searched with exact or
case-insensitive attribute matches over the joined tables.

Every job is a DataFrame plan: Catalyst does the pruning, pushdown and join
planning, and the work is partitioned by Spark.  Sub-packages:

- ``functions``: column expressions (identifier rules, list parsing, text keys).
- ``operators``: DataFrame -> DataFrame building blocks (bridges, search, merge,
  graph iterations, top-k).
- ``sources``: readers and writers (export tables, CSV files, JDBC, the
  generation-based warehouse store).
- ``plans``: complete jobs, each also exposed as ``f(spark, base_dir)``.
- ``streaming``: Structured Streaming versions of the feed and log jobs.
"""

__version__ = "0.1.0"
