"""How the sources of each language differ in their vocabulary, by chunk factorization.

Texts are cut at white space into chunks.  Each document's chunks are counted, the counts are summed
before anything is shuffled, and each distinct chunk is split into its terms once, however often it
occurs; joining these terms back gives the occurrences of every term.

A term's documents can't be added up over its chunks, as one document may hold ``Word`` and ``word,``.
The greatest count of one chunk and the sum over all chunks bound the number.  Only where the wanted
least number lies between the two are the documents themselves counted; each such chunk has
fewer documents than that number, and their ids are kept from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.samples import map_arrow
from reelhouse.intermediate import discard, maybe_in, stored
from reelhouse.llm.texts import FACTOR, find_words, hash_ranges, mix, slices
from reelhouse.tables import read_table

#: A term is a run of ASCII letters and characters outside ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000
SLICE_BYTES = 1 << 25
BLOCK_CELLS = 1 << 16

CHUNKS = "lang string, chunk string, n_docs bigint, docs array<bigint>, sources array<string>, counts array<bigint>"


def byte_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The UTF-8 texts of byte ranges."""
    size = ends - starts
    bounds = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], size)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[at]))


def count_chunks(docs: DataFrame, min_docs: int) -> DataFrame:
    """For slices of the documents: each language's distinct chunks with their documents and occurrences by source.

    ``docs`` holds the ids of a chunk's documents where a slice has fewer than ``min_docs`` of them.
    """
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        langs, sources = (batch.column(i).dictionary_encode() for i in (1, 2))
        for first, end, data, offsets in slices(batch.column(0), SLICE_BYTES):
            starts, ends, words = find_words(data, offsets)
            if not len(starts):
                continue
            doc = np.repeat(np.arange(end - first, dtype=np.int32), words)
            lang, source = (x.indices.to_numpy()[first:end][doc] for x in (langs, sources))
            key = mix(hash_ranges(data, starts, ends) + lang.astype(np.uint64) * np.uint64(FACTOR))
            order = np.lexsort((source, key))
            key, source, doc = key[order], source[order], doc[order]
            new = np.ones((3, len(key)), bool)  # a new chunk, a new source of the chunk, a new document of the chunk
            new[0, 1:] = key[1:] != key[:-1]
            new[1, 1:] = new[0, 1:] | (source[1:] != source[:-1])
            new[2, 1:] = new[0, 1:] | (doc[1:] != doc[:-1])
            chunk, part, one = (np.flatnonzero(x) for x in new)
            n_docs = np.diff(np.append(np.searchsorted(one, chunk), len(one)))
            few = n_docs < min_docs
            ids = doc[one][np.repeat(few, n_docs)].astype(np.int64) + (TaskContext.get().partitionId() << 40) + done[0]
            lists = lambda sizes: pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            part_sizes = np.diff(np.append(np.searchsorted(part, chunk), len(part)))
            word = order[chunk]
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(lang[word])), byte_ranges(data, starts[word], ends[word]), pa.array(n_docs),
                pa.ListArray.from_arrays(lists(np.where(few, n_docs, 0)), pa.array(ids)),
                pa.ListArray.from_arrays(lists(part_sizes), sources.dictionary.take(pa.array(source[part]))),
                pa.ListArray.from_arrays(lists(part_sizes), pa.array(np.diff(np.append(part, len(key)))))],
                names=["lang", "chunk", "n_docs", "docs", "sources", "counts"])
            done[0] += end - first

    done = [0]  # documents that the task has seen
    return map_arrow(docs, ["text", "lang", "source"], run, CHUNKS)


def split_terms(chunk: Column) -> Column:
    """The terms of a chunk in order, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(chunk, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(TERM), F.lit(0))


def term_bounds(chunks: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, chunk, term, sure)`` for the terms that ``min_docs`` documents of the language may have, a row for each time in a chunk.

    ``sure`` says that one chunk alone has so many documents.  Chunks are dealt once, and all their languages share one split.
    """
    totals = chunks.select("lang", "chunk", "n_docs").repartition("chunk").groupBy("chunk", "lang").agg(F.sum("n_docs").alias("n_docs"))
    distinct = totals.groupBy("chunk").agg(F.collect_list(F.struct("lang", "n_docs")).alias("langs"))  # one entry a language
    parts = stored(distinct.select("chunk", "langs", F.explode(split_terms(F.col("chunk"))).alias("term"))
                   .select("chunk", "term", F.explode("langs").alias("x")).select("x.lang", "chunk", "x.n_docs", "term"), "terms")
    bounds = stored(parts.groupBy("lang", "term").agg(F.max("n_docs").alias("least"), F.sum("n_docs").alias("most"))
                    .where(F.col("most") >= min_docs).select("lang", "term", (F.col("least") >= min_docs).alias("sure")), "bounds")
    found = stored(maybe_in(parts, bounds, ["lang", "term"]).join(bounds, ["lang", "term"]).select("lang", "chunk", "term", "sure"), "found")
    discard(parts, bounds)
    return found


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, source, term, n)``: occurrences of the terms that at least ``min_docs`` documents of the language have."""
    chunks = stored(count_chunks(docs, min_docs), "chunks")
    bounds = term_bounds(chunks, min_docs)
    unsure = bounds.where("not sure").select("lang", "chunk", "term")
    holders = (maybe_in(chunks.select("lang", "chunk", "docs"), unsure, ["lang", "chunk"]).join(unsure, ["lang", "chunk"])
               .select("lang", "term", F.explode("docs").alias("doc")).distinct().groupBy("lang", "term").count())
    counted = holders.where(F.col("count") >= min_docs).select("lang", "term")
    kept = stored(bounds.where("sure").unionByName(bounds.join(counted, ["lang", "term"], "left_semi").where("not sure"))
                  .select("lang", "chunk", "term"), "kept")
    rows = maybe_in(chunks.select("lang", "chunk", "sources", "counts"), kept, ["lang", "chunk"]).join(kept, ["lang", "chunk"])
    out = stored(rows.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
                 .groupBy("lang", F.col("x.sources").alias("source"), "term")
                 .agg(F.sum("x.counts").alias("n")), "counts")
    discard(chunks, bounds, kept)
    return out


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one; exact for any count."""
    exact = lambda c: c.cast("decimal(28,0)")
    return F.lit(1) + F.call_function("div", exact(count + SMOOTHING) * F.lit(UNIT).cast("decimal(10,0)"), exact(total + terms * SMOOTHING))


def pair_distances(shares: DataFrame, blank: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the summed differences of all ordered pairs of a language's sources.

    ``shares (lang, block, source, term, p)`` has the terms that a source holds, ``blank`` one row for each source and block with
    the share of a term that it doesn't hold.  Each block of terms is summed on its own.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        source, term = (table[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
        row, p = source.indices.to_numpy(), table["p"].to_numpy()
        is_blank = term.indices.is_null().to_numpy(zero_copy_only=False)
        names = source.dictionary
        grid = np.zeros((len(names), len(term.dictionary)), np.int64)
        grid[row[is_blank]] = p[is_blank][:, None]
        grid[row[~is_blank], term.indices.drop_null().to_numpy()] = p[~is_blank]
        value = np.concatenate([np.abs(grid - line).sum(1) for line in grid])
        left, right = np.divmod(np.arange(len(value)), len(names))
        other = left != right
        return pa.table({"lang": pa.repeat(table["lang"][0], int(other.sum())), "source": names.take(pa.array(left[other])),
                         "item": names.take(pa.array(right[other])), "value": value[other]})

    rows = shares.unionByName(blank.withColumn("term", F.lit(None).cast("string")))
    parts = rows.groupBy("lang", "block").applyInArrow(run, "lang string, source string, item string, value bigint")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source's use of words differs from others of its language.

    Compared are the terms that at least ``min_docs`` documents (rows) of a language hold, by their smoothed
    shares in billionths.  Part ``pair`` ranks every other source of the language by the summed difference of all
    shares; it is 0 where a language has no such term.  Part ``term`` has the ``top`` terms that the source uses most
    above its language.  Ties go by item.  Null text, language and source count as empty.  Other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = term_counts(docs, min_docs)
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = whole.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    held = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(held, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "terms", "lang_total"]))
    width = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) * F.max("terms") / BLOCK_CELLS).alias("blocks"))
    groups = stored(groups.join(width, "lang"), "groups")

    rows = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    shares = rows.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "p")
    blank = groups.where("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), "source",
        share(F.lit(0), F.col("total"), F.col("terms")).alias("p"))
    others = groups.select("lang", F.col("source").alias("item"))
    no_terms = groups.where("terms = 0").select("lang", "source").join(others, "lang").where("source != item").withColumn("value", F.lit(0).cast("bigint"))
    pairs = pair_distances(shares, blank).unionByName(no_terms).withColumn("part", F.lit("pair"))

    usual = whole.join(langs, "lang").select("lang", "term", share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("q"))
    above = (rows.join(usual, ["lang", "term"]).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"), F.lit("term").alias("part")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return (ranked(pairs).unionByName(ranked(above).where(F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))


def source_divergence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The divergence report of all documents of a folder."""
    return source_divergence(read_table(spark, base_dir, "documents"))
