"""Find benchmark items in documents by edit distance.

Each edit breaks no more of an item's phrases than a phrase has words, and moves the
rest by one word at most.  So a stretch of text within the allowed edits keeps a known
number of the item's phrases, near their places.  The items are aligned exactly with
every stretch that does, whatever their length, so no match is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from reelhouse.llm.samples import map_arrow
from reelhouse.llm.texts import FOLDED_VALUES, IS_BREAK, find_words, hash_ranges, plain_words, slices, windows
from reelhouse.tables import read_table

SIMILARITY_PERCENT = 80
PHRASE = 3
BLOCK_WORDS = 1_000_000
FILTER_BITS = 22
#: Places of items' phrases in texts that are held at a time.
HITS = 1 << 22


def align(item: list[int], text: list[int]) -> tuple[int, int]:
    """``(edits, end)``: the least edit distance between ``item`` and any stretch of ``text``, and where that ends first.

    Myers' bit-parallel algorithm: ``up`` and ``down`` hold where a column of the table of
    distances rises or falls by one from word to word of the item.
    """
    places = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = edits, 0
    for end, word in enumerate(text, 1):
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        right, left = down | (full & ~(across | up)), up & across
        if right & last:
            edits += 1
        elif left & last:
            edits -= 1
            if edits < best[0]:
                best = edits, end
        right, left, same = right << 1, left << 1, same | down
        up, down = full & (left | ~(same | right)), full & right & same
    return best


@dataclass
class Phrases:
    """All phrases of one length: sorted hashes, and for each the items and offsets that hold it."""

    hashes: np.ndarray
    first: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[np.ndarray, int, np.ndarray]]) -> Phrases:
        """From ``(hashes, item, offsets)`` of each item."""
        hashes, offsets = (np.concatenate([part[k] for part in parts]) for k in (0, 2))
        items = np.repeat([part[1] for part in parts], [len(part[0]) for part in parts])
        order = np.argsort(hashes, kind="stable")
        known, first = np.unique(hashes[order], return_index=True)
        return cls(known, np.append(first, len(order)), items[order], offsets[order])

    def filter(self) -> np.ndarray:
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        return bits

    def hits(self, at: np.ndarray, found: np.ndarray, bits: np.ndarray, reach: int,
             limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(items, starts, places)``: each item's start by a phrase of it, ``found`` at ``at``; about ``limit`` at a time.

        Parts overlap, so that each stretch of ``reach`` words lies in one part as a whole.
        """
        maybe = np.flatnonzero(bits[found >> np.uint64(64 - FILTER_BITS)])
        row = np.minimum(np.searchsorted(self.hashes, found[maybe]), len(self.hashes) - 1)
        known = self.hashes[row] == found[maybe]
        at, row = at[maybe[known]], row[known]
        copies = self.first[row + 1] - self.first[row]
        total = np.concatenate([[0], np.cumsum(copies)])
        low = 0
        while low < len(at):
            end = max(low + 1, int(np.searchsorted(total, total[low] + limit, "right")) - 1)
            high = int(np.searchsorted(at, at[end - 1] + reach, "right"))
            n = copies[low:high]
            entry = np.arange(total[high] - total[low]) + np.repeat(self.first[row[low:high]] - total[low:high] + total[low], n)
            places = np.repeat(at[low:high], n)
            yield self.items[entry], places - self.offsets[entry], places
            low = end if high < len(at) else high


@dataclass
class ItemIndex:
    """Benchmark items, and their phrases by length."""

    percent: int
    ids: list = field(default_factory=list)
    words: list[np.ndarray] = field(default_factory=list)
    parts: dict[int, list[tuple[np.ndarray, int, np.ndarray]]] = field(default_factory=lambda: defaultdict(list))
    phrases: dict[int, Phrases] = field(default_factory=dict)

    def allowed(self, size: int) -> int:
        return size * (100 - self.percent) // 100

    def add(self, item_id: object, words: np.ndarray) -> None:
        size = len(words)
        length = max(1, min(PHRASE, size // (self.allowed(size) + 1)))
        at, phrases = windows(words, np.array([size]), length)
        self.parts[length].append((phrases, len(self.ids), at))
        self.ids.append(item_id)
        self.words.append(words)

    def frozen(self) -> ItemIndex:
        """A copy that can be sent to tasks."""
        return ItemIndex(self.percent, self.ids, self.words, {}, {length: Phrases.of(parts) for length, parts in self.parts.items()})


def stretches(texts: np.ndarray, items: np.ndarray, starts: np.ndarray, least: np.ndarray, slack: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(text, item, first start, last start)`` wherever ``least[item]`` phrases agree on an item's start within ``slack[item]`` words."""
    order = np.lexsort((starts, items, texts))
    texts, items, starts = texts[order], items[order], starts[order]
    here = np.arange(len(starts))
    other = here + least[items] - 1
    inside = np.minimum(other, len(starts) - 1)
    here = here[(other < len(starts)) & (texts[inside] == texts) & (items[inside] == items) & (starts[inside] - starts <= slack[items])]
    if not len(here):
        return
    text, item, low, high = texts[here], items[here], starts[here], starts[inside[here]]
    new = np.ones(len(here), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1] + slack[item[1:]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(here)) - 1
    yield from zip(text[first].tolist(), item[first].tolist(), low[first].tolist(), high[last].tolist())


def find_items(words: np.ndarray, counts: np.ndarray, index: ItemIndex, filters: dict[int, np.ndarray],
               limit: int = HITS) -> list[tuple[int, int, int, int, int]]:
    """``(text, item, edits, first word, end word)`` of the best match of every item that a text holds."""
    bounds = np.concatenate([[0], np.cumsum(counts)])
    sizes = np.array([len(item) for item in index.words])
    slack = np.array([index.allowed(size) for size in sizes.tolist()])
    best = {}
    for length, phrases in index.phrases.items():
        at, found = windows(words, counts, length)
        text_of = np.repeat(np.arange(len(counts)), counts)
        least = sizes - length + 1 - length * slack
        for items, starts, places in phrases.hits(at, found, filters[length], int((sizes + slack).max()), limit):
            for text, number, first, last in stretches(text_of[places], items, starts, least, slack):
                size, most = int(sizes[number]), int(slack[number])
                low, high = max(int(bounds[text]), first - most), min(int(bounds[text + 1]), last + size + most)
                item, part = index.words[number].tolist(), words[low:high].tolist()
                edits, end = align(item, part)
                if edits <= most and (edits, low + end) < best.get((text, number), (most + 1,))[:2]:
                    best[text, number] = edits, low + end, low + end - align(item[::-1], part[:end][::-1])[1]
    return [(text, number, edits, int(first - bounds[text]), int(end - bounds[text]))
            for (text, number), (edits, end, first) in sorted(best.items())]


def item_blocks(benchmark: DataFrame, percent: int, block_words: int) -> Iterator[ItemIndex]:
    """Indexes of about ``block_words`` words each over all items that have a word."""
    index, held = ItemIndex(percent), 0
    for item_id, text in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        words = plain_words(text)
        if len(words):
            index.add(item_id, words)
            held += len(words)
        if held >= block_words:
            yield index
            index, held = ItemIndex(percent), 0
    if index.ids:
        yield index


def search(frozen: Broadcast, texts: pa.Array) -> Iterator[tuple[int, int, list[tuple[int, int, int, int, int]]]]:
    """For each slice of texts its rows and ``find_items``."""
    index = frozen.value
    filters = {length: phrases.filter() for length, phrases in index.phrases.items()}
    for first, end, data, offsets in slices(texts):
        starts, ends, counts = find_words(data, offsets, IS_BREAK)
        yield first, end, find_items(hash_ranges(data, starts, ends, FOLDED_VALUES), counts, index, filters)


MATCH = "edits long, item_words long, first_word long, end_word long"


def find_contamination(docs: DataFrame, benchmark: DataFrame, percent: int = SIMILARITY_PERCENT,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, item_id, edits, item_words, first_word, end_word)``: each item that a document holds.

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of letters and digits in any
    case.  A document holds an item if a stretch of its words is at most ``100 - percent``
    percent of the item's words in edits away; the best stretch is given, ``end_word``
    exclusive.  Items are searched in blocks of about ``block_words`` words, each in a pass
    over the documents, so what tasks receive stays bounded.  Null and empty texts and items
    match nothing; repeated rows are all reported.
    """
    spark, ids = docs.sparkSession, (docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType)
    schema = f"doc_id {ids[0]}, item_id {ids[1].simpleString()}, {MATCH}"
    item_type = to_arrow_type(ids[1])
    out = spark.createDataFrame([], schema)
    for index in item_blocks(benchmark, percent, block_words):
        def run(batch: pa.RecordBatch, frozen: Broadcast = spark.sparkContext.broadcast(index.frozen())) -> Iterator[pa.RecordBatch]:
            index = frozen.value
            for first, _, found in search(frozen, batch.column(1)):
                text, number, edits, low, high = (list(x) for x in zip(*found)) if found else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([first + t for t in text], pa.int64())), pa.array([index.ids[n] for n in number], item_type),
                     pa.array(edits, pa.int64()), pa.array([len(index.words[n]) for n in number], pa.int64()),
                     pa.array(low, pa.int64()), pa.array(high, pa.int64())],
                    names=["doc_id", "item_id", "edits", "item_words", "first_word", "end_word"])

        out = out.unionByName(map_arrow(docs, ["doc_id", "text"], run, schema))
    return out


def keep_clean(docs: DataFrame, benchmark: DataFrame, percent: int = SIMILARITY_PERCENT, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    place = docs.columns.index("text")
    for index in item_blocks(benchmark, percent, block_words):
        def run(batches: Iterator[pa.RecordBatch],
                frozen: Broadcast = docs.sparkSession.sparkContext.broadcast(index.frozen())) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for first, _, found in search(frozen, batch.column(place)):
                    clean[[first + text for text, *_ in found]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document; documents that hold none have no row."""
    return find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
