"""An exact join of documents by the Jaccard similarity of their word shingles, by T-occurrence search.

A set with at least a share of its tokens in common with a query occurs on that many of the query's inverted
lists.  DivideSkip sets the longest lists aside, merges the short ones, and looks only the sets that they hold often enough up in the
long ones by binary search.

Each search runs over a bounded part of the documents.  The parts come from a rule that loses no link: if two sets
differ in at most ``d`` tokens and the range of hashes is cut into ``d + 1`` intervals, the sets agree in one of them.  Documents
that share an interval's content are a group.  First each group's leader searches the group; linked
documents become one component.  Groups that still hold several components are then searched in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.near_duplicates import merge_labels, open_blocks, shingle_sets, whole_sets
from reelhouse.llm.samples import map_arrow
from reelhouse.intermediate import discard, maybe_in, stored
from reelhouse.llm.texts import FACTOR, mix, slices
from reelhouse.tables import read_table

WORDS = 3
SIMILARITY_PERCENT = 90
BLOCK_SIZE = 1 << 19
#: Intervals without tokens say nothing.  A set that has one among so few is cut in other ways too, up to ``CUTS``.  With more
#: intervals, differences are never so many and so evenly spread that only empty ones agree.
FEW_INTERVALS = 64
CUTS = 4
PROBES = 1 << 20
#: How many searches in the long lists cost as much as one step of merging.
PROBE_COST = 0.01
LARGEST_SET = 1 << 40


def size_classes(percent: int) -> np.ndarray:
    """The least size of each class; similar sets are of the same class or of neighbouring ones."""
    least = [1]
    while least[-1] < LARGEST_SET:
        least.append(max(least[-1] + 1, least[-1] * 100 // percent + 1))
    return np.array(least)


def interval_keys(tokens: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(set, key)`` of all intervals with tokens, for the set's own size class and the next.

    Two sets of at least ``percent`` similarity that aren't equal share a key, except with a probability
    far below that of a hash collision: all intervals in which they agree would have to be empty in each of ``CUTS`` cuts.
    """
    least, n = size_classes(percent), np.diff(bounds)
    sets, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for above in (0, 1):
        size_class = np.searchsorted(least, n, "right") - 1 + above
        # The larger of two sets in this class has fewer tokens than the next class; this bounds where they differ.
        parts = 2 * (100 - percent) * (least[size_class + 1] - 1) // (100 + percent) + 1
        left = np.flatnonzero((n > 0) & (parts > 1))
        for cut in range(CUTS):
            if not len(left):
                break
            owner = np.repeat(left, n[left])
            at = np.arange(len(owner)) + np.repeat(bounds[left] - np.cumsum(n[left]) + n[left], n[left])
            value = tokens[at]
            if cut:
                value = mix(value + np.uint64(cut * FACTOR % 2**64))
                order = np.lexsort((value, owner))
                owner, value = owner[order], value[order]
            part = ((value >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
            first = np.flatnonzero(new)
            name = mix(part[first] * np.uint64(CUTS) + np.uint64(cut) + (size_class[owner[first]].astype(np.uint64) << np.uint64(48)))
            sets.append(owner[first])
            keys.append(mix(np.add.reduceat(mix(value), first) ^ name))
            left = left[(parts[left] <= FEW_INTERVALS) & (np.bincount(owner[first], minlength=len(n))[left] < parts[left])]
    return np.concatenate(sets), np.concatenate(keys)


def read_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, set_id, keys)``: equal ``set_id`` means equal shingle sets; null for an empty set."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, end, data, offsets in slices(batch.column(1)):
            tokens, bounds = shingle_sets(data, offsets, words)
            n = np.diff(bounds)
            owner, keys = interval_keys(tokens, bounds, percent)
            order = np.argsort(owner, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(n)))])
            ids, full = [None] * len(n), np.flatnonzero(n)
            if len(full):
                sums = np.stack([np.add.reduceat(tokens, bounds[full]), np.add.reduceat(mix(tokens), bounds[full])], 1)
                for i, row in zip(full, sums):
                    ids[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(n), pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[order].view(np.int64)))],
                names=["doc_id", "n_shingles", "set_id", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs, ["doc_id", "text"], run, f"doc_id {kind}, n_shingles bigint, set_id binary, keys array<bigint>")


def groups(nodes: DataFrame) -> DataFrame:
    """``(key, node)`` for keys that two nodes or more share; of keys with the same nodes only one."""
    rows = nodes.select("node", F.explode("keys").alias("key"))
    common = stored(rows.groupBy("key").count().where("count > 1").select("key"), "common")
    shared = stored(maybe_in(rows, common, ["key"]).join(common, "key").select("key", "node"), "shared")
    alike = shared.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("all"), F.min("node").alias("least"))
    one = alike.groupBy("n", "all", "least").agg(F.min("key").alias("key")).select("key")
    out = stored(shared.join(one, "key").select("key", "node"), "groups")
    discard(common, shared)
    return out


class Index:
    """Inverted lists of some sets: ``tokens[bounds[i]:bounds[i + 1]]`` is set ``i``."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray):
        self.size = np.diff(bounds)
        order = np.argsort(tokens, kind="stable")
        self.holders = np.repeat(np.arange(len(self.size)), self.size)[order]
        self.names, self.starts, self.length = np.unique(tokens[order], return_index=True, return_counts=True)
        #: List and set as one ascending number, so that one binary search looks up any set in any list.
        self.entries = np.repeat(np.arange(len(self.names)), self.length) * len(self.size) + self.holders

    def search(self, query: np.ndarray, percent: int, wanted: np.ndarray) -> np.ndarray:
        """The ``wanted`` sets whose similarity to the set ``query`` is ``percent`` or more."""
        lists = np.minimum(np.searchsorted(self.names, query), len(self.names) - 1)
        lists = lists[self.names[lists] == query]
        needed = -(-len(query) * percent // 100)  # no smaller number in common gives the similarity
        if len(lists) < needed:
            return np.zeros(0, np.int64)
        lists = lists[np.argsort(self.length[lists], kind="stable")]
        n_long = min(needed - 1, int(needed / (PROBE_COST * np.log2(self.length[lists[-1]] + 1) + 1)))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        size = self.length[short]
        at = np.arange(size.sum()) + np.repeat(self.starts[short] - np.cumsum(size) + size, size)
        found, times = np.unique(self.holders[at], return_counts=True)
        likely = (times >= needed - n_long) & wanted[found]
        found, times = found[likely], times[likely]
        step = max(1, PROBES // max(1, n_long))
        for k in range(0, len(found) if n_long else 0, step):
            probes = long[:, None] * len(self.size) + found[k:k + step]
            place = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
            times[k:k + step] += (self.entries[place] == probes).sum(0)
        return found[times * 100 >= (self.size[found] + len(query) - times) * percent]


def linked_labels(label: np.ndarray, asks: np.ndarray, answers: np.ndarray, tokens: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Distinct pairs of different labels, of a set that asks and a similar one that answers."""
    index, found = Index(tokens, bounds), [np.zeros((0, 2), np.int64)]
    for i in np.flatnonzero(asks):
        hits = np.unique(label[index.search(tokens[bounds[i]:bounds[i + 1]], percent, answers & (label != label[i]))])
        found.append(np.stack([np.full(len(hits), label[i]), hits], 1))
    return np.unique(np.sort(np.concatenate(found), 1), axis=0)


def search_parts(parts: DataFrame, sets: DataFrame, by: list[str], percent: int) -> DataFrame:
    """Links ``(a, b)`` between labels, searched within each part; ``parts`` has ``node, label, asks, answers``."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks()
        names = rows["label"].combine_chunks().dictionary_encode()
        shingles = rows["shingles"].combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy())])
        pairs = linked_labels(names.indices.to_numpy(), *(rows[c].to_numpy() for c in ("asks", "answers")), shingles.flatten().to_numpy(), bounds, percent)
        return pa.table({"a": names.dictionary.take(pa.array(pairs[:, 0])), "b": names.dictionary.take(pa.array(pairs[:, 1]))})

    kind = parts.schema["label"].dataType.simpleString()
    return parts.join(sets, "node").groupBy(*by).applyInArrow(run, f"a {kind}, b {kind}").distinct()


def leader_parts(keys: DataFrame, sizes: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Parts of about ``block_size`` tokens in which the leaders of groups search their members.

    The order that names leaders is the same for all groups, so groups of the same copies have the same leader.  A part
    serves many small groups; a large group is dealt over several parts, each of which has its leader.
    """
    rows = keys.join(sizes, "node")
    lead = rows.groupBy("key").agg(F.max_by(F.struct("node", "n"), F.xxhash64("node")).alias("lead"))
    near = F.least("n", "lead.n") * 100 >= F.greatest("n", "lead.n") * percent
    pairs = stored(rows.join(lead, "key").where((F.col("node") != F.col("lead.node")) & near)
                   .select(F.col("lead.node").alias("lead"), "node", "n").distinct(), "pairs")
    places = max(1, (pairs.agg(F.sum("n")).first()[0] or 0) // block_size)
    shares = pairs.groupBy("lead").agg(F.ceil(F.sum("n") / block_size).alias("shares"))
    rows = pairs.join(shares, "lead").select(
        F.when(F.col("shares") > 1, F.xxhash64("lead")).otherwise(F.pmod(F.xxhash64("lead"), F.lit(places))).alias("part"),
        F.pmod(F.xxhash64("node"), "shares").alias("share"), "lead", "node")
    sides = F.explode(F.array(F.struct(F.col("lead").alias("node"), F.lit(True).alias("asks")), F.struct("node", F.lit(False).alias("asks"))))
    return (rows.select("part", "share", sides.alias("x")).groupBy("part", "share", "x.node").agg(F.max("x.asks").alias("asks"))
            .select("part", "share", "node", F.col("node").alias("label"), "asks", F.lit(True).alias("answers")))


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the least id that links reach.  Words are separated by white space, A to Z
    count in either case, and a shorter text has its whole word sequence as its only shingle.  A document without
    words, or with a null text, is its own component.  One with a null id links with nothing and has a null
    ``component_id``.  Repeated rows get equal results.  Other columns are ignored.
    """
    read = stored(read_sets(docs, words, percent), "sets")
    nodes = stored(read.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("n"), F.first("keys").alias("keys")), "nodes")
    found = stored(read.drop("keys"), "found")
    discard(read)
    keys = groups(nodes)
    labels = stored(nodes.select("node", "n").distinct().join(keys.select("node").distinct(), "node", "left_semi")
                    .select("node", F.col("node").alias("label"), "n"), "labels")
    sets = stored(whole_sets(docs, labels, words), "shingles")
    links = stored(search_parts(leader_parts(keys, labels.select("node", "n"), percent, block_size), sets, ["part", "share"], percent), "links")
    labels = stored(merge_labels(labels, links), "labels")
    blocks = open_blocks(keys, labels, block_size).withColumn("asks", ~F.col("second"))
    blocks = blocks.withColumn("answers", F.col("second") | (F.col("low") == F.col("high")))
    links = stored(search_parts(blocks, sets, ["family", "low", "high"], percent), "links")
    labels = stored(merge_labels(labels, links), "labels")
    discard(sets, keys)
    component = nodes.select("set_id", "node").join(labels.select("node", "label").distinct(), "node", "left")
    least = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "node", "doc_id"))
    return (found.select("doc_id", "n_shingles", "set_id").join(component, "set_id", "left")
            .select("doc_id", "n_shingles", least.alias("component_id")))


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The components of all documents of a folder."""
    return similar_documents(read_table(spark, base_dir, "documents"))
