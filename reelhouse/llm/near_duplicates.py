"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

Two small collections of MinHash bands are computed for each distinct shingle
set.  The key of a table combines one band of either collection, so ``b`` bands
each give ``b * b`` tables for ``2 * b`` bands' work.  Exact copies share one
node from the start.

Documents that share a table key are candidates.  A group of copies may be
huge, so its pairs are never listed: every member is first compared with one
leader of its group, and confirmed links merge components.  Members of groups
that still hold several components are then compared in blocks of bounded size,
each pair of blocks in one task that returns only the links it finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.samples import map_arrow
from reelhouse.intermediate import discard, leftovers_deleted, maybe_in, stored, surely_not_in
from reelhouse.llm.texts import LOWER_VALUES, find_words, hash_ranges, mix, slices, windows
from reelhouse.operators.graph import connected_components
from reelhouse.tables import read_table

WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 8
BAND_HASHES = 3
BLOCK_SIZE = 1 << 19
ROW_COST = 256


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: text ``i`` has the sorted distinct shingles ``hashes[bounds[i]:bounds[i + 1]]``.

    A text of fewer words has one shingle, its whole word sequence.
    """
    starts, ends, counts = find_words(data, offsets)
    hashes = hash_ranges(data, starts, ends, LOWER_VALUES)
    doc = np.repeat(np.arange(len(counts)), counts)
    parts = []
    for size in range(1, words + 1):
        at, keys = windows(hashes, counts, size)
        if size < words:
            short = counts[doc[at]] == size
            at, keys = at[short], keys[short]
        parts.append((doc[at], keys))
    doc, keys = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((keys, doc))
    doc, keys = doc[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    doc, keys = doc[new], keys[new]
    return keys, np.searchsorted(doc, np.arange(len(counts) + 1))


def sketch(docs: DataFrame, words: int, hashes: int) -> DataFrame:
    """``(doc_id, n_shingles, set_id, minhash)``: equal ``set_id`` means equal shingle sets; null for an empty set."""
    factors = mix(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, end, data, offsets in slices(batch.column(1)):
            keys, bounds = shingle_sets(data, offsets, words)
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            at = bounds[full]
            least = np.empty((len(full), hashes), np.int32)
            for k, factor in enumerate(factors if len(full) else []):
                least[:, k] = (np.minimum.reduceat(mix(keys * factor), at) >> np.uint64(20)).astype(np.uint32).view(np.int32)
            ids = [None] * len(n)
            if len(full):
                whole = np.stack([np.add.reduceat(keys, at), np.add.reduceat(mix(keys), at)], 1)
                for i, row in zip(full, whole):
                    ids[i] = row.tobytes()
            rows = np.zeros(len(n) + 1, np.int32)
            rows[1:] = np.cumsum(n > 0) * hashes
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(n), pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(rows), pa.array(least.ravel()))],
                names=["doc_id", "n_shingles", "set_id", "minhash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs, ["doc_id", "text"], run,
                     f"doc_id {kind}, n_shingles long, set_id binary, minhash array<int>")


def whole_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``(node, shingles)`` of the documents that ``nodes`` names."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, end, data, offsets in slices(batch.column(1)):
            keys, bounds = shingle_sets(data, offsets, words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(keys.view(np.int64)))],
                names=["node", "shingles"])

    chosen = docs.select(F.col("doc_id").alias("node"), "text").join(nodes.select("node"), "node", "left_semi")
    return map_arrow(chosen, ["node", "text"], run, f"node {docs.schema['doc_id'].dataType.simpleString()}, shingles array<bigint>")


def band_keys(bands: int, band_hashes: int) -> Column:
    """The keys of all ``2 * bands`` bands of a ``minhash`` column."""
    return F.transform(F.sequence(F.lit(0), F.lit(2 * bands - 1)), lambda i: F.xxhash64(
        i, F.slice("minhash", i * band_hashes + 1, F.lit(band_hashes))))


def shared_keys(nodes: DataFrame, bands: int) -> DataFrame:
    """``(key, node)`` for every table key that two nodes or more have.

    Bands that no other node has are dropped first: without one shared band of
    either collection no combined key can be shared.
    """
    rows = nodes.select("node", F.posexplode("bands").alias("place", "band"))
    common = rows.groupBy("band").count().where("count > 1").select("band")
    shared = rows.join(common, "band").groupBy("node").agg(
        F.collect_set(F.when(F.col("place") < bands, F.col("band"))).alias("left"),  # ``bands`` at most
        F.collect_set(F.when(F.col("place") >= bands, F.col("band"))).alias("right"))
    keys = (shared.select("node", F.explode("left").alias("left"), "right")
            .select("node", "left", F.explode("right").alias("right"))
            .select("node", F.xxhash64("left", "right").alias("key")))
    common = keys.groupBy("key").count().where("count > 1").select("key")
    return keys.join(common, "key").select("key", "node")


def leader_pairs(keys: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: each member of a key's group with the group's leader, where sizes allow the similarity.

    The order that names leaders is the same for all keys, so groups of the same copies have the same leader.
    """
    rows = keys.join(nodes, "node")
    lead = rows.groupBy("key").agg(F.max_by(F.struct("node", "n"), F.xxhash64("node")).alias("lead"))
    near = F.least("n", "lead.n") * 100 >= F.greatest("n", "lead.n") * percent
    return (rows.join(lead, "key").where((F.col("node") != F.col("lead.node")) & near)
            .select(F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b")).distinct())


def similar(left: str, right: str, percent: int) -> Column:
    both = F.size(F.array_intersect(left, right))
    return both * 100 >= (F.size(left) + F.size(right) - both) * percent


def merge_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` with one label for all that ``links (a, b)`` between labels connect."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.concat_ws(" ", "a", "b").alias("movie"))
    merged = connected_components(ends).select(F.col("node").alias("label"), "component")
    return labels.join(merged, "label", "left").select("node", F.coalesce("component", "label").alias("label"), "n")


def open_blocks(keys: DataFrame, labels: DataFrame, block_size: int) -> DataFrame:
    """``(node, label, family, low, high, second)``: what is left to compare, dealt into pairs of blocks.

    A key's group is open if it has several components and members that its leader didn't settle.
    Open groups that share a component form a family.  A family's largest component has blocks of its
    own, which are compared with the others' blocks but not with each other: a group of copies that has
    merged costs no more than its stragglers ask for.  A block holds about ``block_size`` shingles.
    """
    rows = keys.join(labels, "node")
    unsettled = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("label").alias("least"), F.max("label").alias("most"))
                 .where("members > 2 and least != most").select("key"))
    members = stored(rows.join(unsettled, "key").select("key", "node", "label", "n"), "open")
    families = connected_components(members.select(F.col("label").alias("node"), F.col("key").cast("string").alias("movie")).distinct())
    rows = members.select("node", "label", "n").distinct().join(
        families.select(F.col("node").alias("label"), F.col("component").alias("family")), "label")
    parts = rows.groupBy("family", "label").agg(F.sum(F.col("n") + ROW_COST).alias("cost"))
    blocks = lambda cost: F.ceil(cost / block_size).cast("int")
    plan = parts.groupBy("family").agg(
        F.max_by("label", F.struct("cost", "label")).alias("main"), blocks(F.max("cost")).alias("main_blocks"),
        blocks(F.sum("cost") - F.max("cost")).alias("rest_blocks"))
    is_main = F.col("label") == F.col("main")
    place = F.xxhash64("node")
    block = F.when(is_main, F.col("rest_blocks") + F.pmod(place, "main_blocks")).otherwise(F.pmod(place, "rest_blocks"))
    last = F.col("rest_blocks") - 1 + F.when(is_main, 0).otherwise(F.col("main_blocks"))
    return (rows.join(plan, "family").select("node", "label", "family", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
            .select("node", "label", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    (F.col("block") > F.col("other")).alias("second")))


def links_between(label: np.ndarray, second: np.ndarray, tokens: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Distinct pairs of labels with similar sets: of the first block with the second, or within the only one.

    Set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``.  For each set of the first block, the lists of
    the sets that hold its tokens are counted, so memory stays within the size of the two blocks.
    """
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    _, token = np.unique(tokens, return_inverse=True)
    holders = owner[np.argsort(token, kind="stable")]
    ends = np.cumsum(np.bincount(token))
    starts = ends - np.bincount(token)
    partner = second if second.any() else np.ones(len(size), bool)
    found = []
    for i in np.flatnonzero(~second):
        held = token[bounds[i]:bounds[i + 1]]
        length = ends[held] - starts[held]
        at = np.arange(length.sum()) + np.repeat(starts[held] - np.cumsum(length) + length, length)
        both = np.bincount(holders[at], minlength=len(size))
        j = np.flatnonzero(partner & (label != label[i]) & (both * 100 >= (size + size[i] - both) * percent))
        found.append(np.stack([np.full(len(j), label[i]), label[j]], 1))
    return np.unique(np.sort(np.concatenate(found), 1), axis=0) if found else np.zeros((0, 2), int)


def block_links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the labels of each pair of blocks, by exact comparison of whole sets."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks()
        names = rows["label"].combine_chunks().dictionary_encode()
        sets = rows["shingles"].combine_chunks()
        pairs = links_between(names.indices.to_numpy(), rows["second"].to_numpy(), sets.flatten().to_numpy(),
                              np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())]), percent)
        return pa.table({"a": names.dictionary.take(pa.array(pairs[:, 0])), "b": names.dictionary.take(pa.array(pairs[:, 1]))})

    kind = blocks.schema["label"].dataType.simpleString()
    return blocks.join(sets, "node").groupBy("family", "low", "high").applyInArrow(run, f"a {kind}, b {kind}").distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT, bands: int = BANDS,
                    band_hashes: int = BAND_HASHES, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the least id among all that links
    reach, and ``kept`` marks the document that has it.  Every link is confirmed on whole
    sets.  A pair at exactly 80 percent shares a key with probability 0.99, and no pair that
    shares one is missed.  A document without words is its own component.  One with a null id
    links with nothing and is kept; its ``component_id`` is null.  Repeated rows get equal results.
    """
    sketches = stored(sketch(docs, words, 2 * bands * band_hashes), "sketches")
    nodes = stored(sketches.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("n"), F.first("minhash").alias("minhash"))
        .withColumn("bands", band_keys(bands, band_hashes)).drop("minhash"), "nodes")
    keys = stored(shared_keys(nodes, bands), "keys")
    labels = stored(nodes.select("node", "n").distinct().join(keys.select("node").distinct(), "node", "left_semi")
                    .select("node", F.col("node").alias("label"), "n"), "labels")
    sets = stored(whole_sets(docs, labels, words), "shingles")
    links = stored(
        leader_pairs(keys, labels.select("node", "n"), percent)
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        .where(similar("set_a", "set_b", percent)).select("a", "b"), "links")
    labels = stored(merge_labels(labels, links), "labels")
    links = stored(block_links(open_blocks(keys, labels, block_size), sets, percent), "links")
    labels = stored(merge_labels(labels, links), "labels")
    found = nodes.select("set_id", "node").join(labels.select("node", "label").distinct(), "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "node", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that ``near_duplicates`` doesn't keep, with all their columns.

    Of rows with the same id and text one stays.  Rows with a null id all stay, and so do those of an id with several
    texts if one of them is kept.  What becomes of an id is found without texts, and only documents whose id may
    go or repeat are moved, once.
    """
    with leftovers_deleted(docs.sparkSession):
        found = stored(near_duplicates(docs).select("doc_id", "kept"), "groups", keep=True)
    marks = stored(found.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("__rows"), F.max("kept").alias("__kept"))
                   .where("__rows > 1 or not __kept"), "marks", keep=True)
    discard(found)
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(1))
    moved = (maybe_in(docs, marks, ["doc_id"]).join(marks, "doc_id", "left").where(F.coalesce("__kept", F.lit(True)))
             .withColumn("__nth", F.row_number().over(same)).where("__rows is null or __nth = 1"))
    return surely_not_in(docs, marks, ["doc_id"]).select(docs.columns).unionByName(moved.select(docs.columns))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of four words."""
    return near_duplicates(read_table(spark, base_dir, "documents"), words=4)
