"""Reading film metadata exports delivered as CSV.

Two dialects are supported:

- ``rfc4180``: fields may be quoted, a doubled quote inside quotes is one
  quote, and a quoted field may span lines.  An empty unquoted field is null;
  a quoted empty field is the empty string.
- ``default``: Spark's CSV defaults, one physical line per record, backslash
  as the escape character.  Quoted line breaks split records; this is kept
  for reading exports exactly as older loaders did.

Exports arrive either as files (``read_csv_files``) or as a table of their
lines (``parse_csv_lines``: file name, line number, line text).  For the
table form, record boundaries are found from quote parity: a line starts a
record when the lines before it in its file hold an even number of quote
characters.  The parity is a running sum per file, computed in line blocks so
that one large file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.sequence import running_total
from reelhouse.tables import RAW_COLUMNS, RAW_SCHEMA

# Spark reads an unquoted empty field as the configured null text; with this
# placeholder (which never occurs in text) a quoted empty field stays "".
_NO_NULL_TEXT = "\u0000"

RFC4180_OPTIONS = {"escape": '"', "nullValue": _NO_NULL_TEXT, "multiLine": "true"}
DEFAULT_OPTIONS: dict[str, str] = {}

LINE_BLOCK = 4096


def raw_schema_ddl() -> str:
    return ", ".join(f"`{c}` STRING" for c in RAW_COLUMNS)


def read_csv_files(spark: SparkSession, path: str, rfc4180: bool = True) -> DataFrame:
    """Read headed export files with the declared all-text schema.

    With ``rfc4180`` each file is parsed as a whole (quoted line breaks are
    allowed), so a file is one task: deliver many files rather than one.
    """
    opts = RFC4180_OPTIONS if rfc4180 else DEFAULT_OPTIONS
    return spark.read.schema(RAW_SCHEMA).options(header="true", **opts).csv(path)


def csv_records(lines: DataFrame) -> DataFrame:
    """Group physical lines into RFC 4180 records: ``(file_name, line_no, record)``.

    ``line_no`` is the record's first line; the header (line 1) is dropped.
    """
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    df = lines.select("file_name", "line_no", "line", quotes.alias("__q"),
                      F.floor(F.col("line_no") / LINE_BLOCK).alias("__block"))
    df = running_total(df, ["file_name"], "line_no", "__block", F.col("__q"), "__q_before",
                       how="sum", inclusive=False)
    df = df.withColumn("__start", F.when(F.col("__q_before") % 2 == 0, F.col("line_no")))
    df = running_total(df, ["file_name"], "line_no", "__block", F.col("__start"), "__record",
                       how="max", inclusive=True)
    parts = df.groupBy("file_name", "__record").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__parts"))
    text = F.concat_ws("\n", F.transform("__parts", lambda p: p["line"]))
    return (parts.where(F.col("__record") > 1)
            .select("file_name", F.col("__record").alias("line_no"), text.alias("record"))
            .where(F.col("record") != ""))


def parse_records(records: DataFrame, rfc4180: bool = True, text_col: str = "record") -> DataFrame:
    """Parse record texts into the 24 raw columns (all text)."""
    opts = {k: v for k, v in (RFC4180_OPTIONS if rfc4180 else DEFAULT_OPTIONS).items() if k != "multiLine"}
    parsed = records.select(F.from_csv(F.col(text_col), raw_schema_ddl(), opts).alias("r"))
    return parsed.select(*[F.col("r")[c].alias(c) for c in RAW_COLUMNS])


def parse_csv_lines(lines: DataFrame, rfc4180: bool = True) -> DataFrame:
    """Raw export rows from a table of CSV lines (``file_name, line_no, line``).

    With ``rfc4180`` quoted line breaks join lines into one record; otherwise
    every physical line after the header is a record, blank lines skipped.
    """
    if rfc4180:
        return parse_records(csv_records(lines), rfc4180=True)
    body = lines.where((F.col("line_no") > 1) & (F.trim("line") != ""))
    return parse_records(body, rfc4180=False, text_col="line")
