"""Pack tokenized documents into training sequences of balanced cost.

A sequence's estimated cost has a linear part and a quadratic one for attention
within each piece.  Documents go, longest first, to the sequence of lowest cost
that still has room for them.  What fits nowhere whole is cut.  The sequences of
a batch have exactly the room that its tokens need: full ones, and a few whose
lengths are powers of two for the rest, so no place is padded.

Each task packs its own documents in batches of bounded size.  No text moves
between tasks, and a lost task repeats only its own batches.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.tables import read_table

CAPACITY = 2048
END_ID = 1
BATCH_TOKENS = 1 << 20
#: How a byte-level vocabulary of this kind splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks equal its ids, with its added tokens, from the content of its JSON file."""
    model = json.loads(vocabulary)
    special = {x["content"]: x["id"] for x in model["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Ids of whole texts.  A text that the fast encoder can't take, such as a million spaces, goes to the slow one."""

    def __init__(self, vocabulary: str) -> None:
        self.vocabulary, self.fast, self.slow = vocabulary, load_tokenizer(vocabulary), None

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            self.slow = self.slow or Tokenizer.from_str(self.vocabulary)
            return self.slow.encode(text, add_special_tokens=False).ids


def capacities(tokens: int, capacity: int) -> np.ndarray:
    """Room that adds up to ``tokens``: full sequences, then falling powers of two."""
    rest = tokens % capacity
    powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.array([capacity] * (tokens // capacity) + powers, np.int64)


def assign(sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` for every piece; pieces fill all ``capacities`` exactly."""
    room = capacities(int(sizes.sum()), capacity)
    used, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    pieces = []

    def put(doc: int, start: int, length: int, sequence: int) -> None:
        pieces.append((doc, start, length, sequence, int(used[sequence])))
        used[sequence] += length
        room[sequence] -= length
        cost[sequence] += length + length * length / capacity

    for doc in np.argsort(-sizes, kind="stable").tolist():
        start, left = 0, int(sizes[doc])
        while left:
            fits = np.flatnonzero(room >= left)
            if len(fits):
                put(doc, start, left, int(fits[cost[fits].argmin()]))
                break
            sequence = int(room.argmax())  # fewest cuts
            length = int(room[sequence])
            put(doc, start, length, sequence)
            start, left = start + length, left - length
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per piece: ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``.

    A document's ids are its text's, then ``end_id``; a null text counts as empty.  An added
    token of the vocabulary, such as ``<|endoftext|>``, has its own id in texts too.  ``start``
    counts the document's ids before the piece, ``offset`` the sequence's.  ``ids`` holds
    little-endian unsigned 32-bit numbers.  Pieces of a sequence are gapless, and lengths are
    ``capacity``, a power of two, or less.  Repeated rows are packed each for itself.  A task
    holds about ``batch_tokens`` ids at a time, or one document's.  ``capacity`` is a power of two.
    """
    with open(tokenizer_path, encoding="utf-8") as file:  # read once; executors need not see the file
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.select("doc_id").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        number = TaskContext.get().partitionId() << 40
        ids, held, names = [], 0, []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number, held
            sizes = np.array([len(x) for x in ids])
            doc, start, length, sequence, offset = (np.array(x) for x in zip(*assign(sizes, capacity)))
            for first in range(0, len(doc), 4096):
                part = slice(first, first + 4096)
                content = [ids[d][s:s + n].tobytes() for d, s, n in zip(doc[part], start[part], length[part])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[d] for d in doc[part]], name_type), pa.array(start[part]), pa.array(length[part]), pa.array(sizes[doc[part]]),
                     pa.array(number + sequence[part]), pa.array(offset[part]), pa.array(content, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            number += int(sequence.max()) + 1
            held = 0
            ids.clear()
            names.clear()

        for batch in batches:
            name_type = batch.column(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(np.array(encoder.encode(text.as_py() or "") + [end_id], "<u4"))
                names.append(name)
                held += len(ids[-1])
                if held >= batch_tokens:
                    yield from flush()
        if ids:
            yield from flush()

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (pack_documents(read_table(spark, base_dir, "documents"), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
