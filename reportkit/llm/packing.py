"""Pack tokenized documents into fixed windows with next to no padding.

A document longer than a window first fills whole windows of its own.  The
remainders are packed by minimum bin slack: each window takes the longest piece
left and, of all multisets of the other lengths, the one that comes closest to
filling it.  Which sums can be reached is a bit set, grown by one length at a
time; walking back through its states gives how many pieces of each length go in.

Remainders are dealt to packs of bounded size by row, whatever document they
come from, so no key can crowd a task.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.runs import key_runs
from reportkit.llm.stored import stored
from reportkit.llm.tokens import text_ids
from reportkit.session import read_table

WINDOW = 4096
END_OF_DOCUMENT = 2
PACK_PIECES = 8192
TOKENIZER_FILE = "word_bpe_49k.json"


def fill_window(lengths: list[int], counts: list[int], room: int) -> dict[int, int]:
    """How many pieces of which lengths leave the least of ``room`` unused, by index.

    ``lengths`` fall; ``counts`` limits each.  Sums reached so far are the bits
    of one integer; a length's pieces are added in powers of two, and the
    search ends as soon as the room can be filled.
    """
    mask = (1 << room + 1) - 1
    reached, states = 1, []
    for i in range(bisect_left(lengths, -room, key=neg), len(lengths)):
        left, pieces = min(counts[i], room // lengths[i]), 1
        while left and not reached >> room & 1:
            pieces = min(pieces, left)
            states.append((reached, i, pieces))
            reached |= reached << pieces * lengths[i] & mask
            left -= pieces
            pieces *= 2
        if reached >> room & 1:
            break
    total, used = reached.bit_length() - 1, {}
    for before, i, pieces in reversed(states):
        if not before >> total & 1:
            used[i] = used.get(i, 0) + pieces
            total -= pieces * lengths[i]
    return used


def pack(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece."""
    order = np.argsort(-lengths, kind="stable")
    sizes, following, counts = np.unique(-lengths[order], return_index=True, return_counts=True)
    sizes, following, counts = (-sizes).tolist(), following.tolist(), counts.tolist()
    place, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = longest = emptied = 0
    while longest < len(sizes):
        counts[longest] -= 1
        used = fill_window(sizes, counts, window - sizes[longest])
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        for _ in range(min(counts[i] // n for i, n in used.items())):   # the same filling again
            at = 0
            for i, n in used.items():
                for piece in order[following[i]:following[i] + n]:
                    place[piece], offset[piece] = number, at
                    at += sizes[i]
                following[i] += n
                counts[i] -= n
            number += 1
        emptied += sum(not counts[i] for i in used)
        if emptied * 4 > len(sizes):
            left = [i for i in range(len(sizes)) if counts[i]]
            sizes, following, counts = ([x[i] for i in left] for x in (sizes, following, counts))
            longest = emptied = 0
        while longest < len(sizes) and not counts[longest]:
            longest += 1
    return place, offset


def _pieces(definition: str, window: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            out = []
            for doc_id, tokens in zip(ids, text_ids(batch["text"], definition)):
                tokens = np.append(tokens, end_id).astype("<u4")
                for start in range(0, len(tokens), window):
                    part = tokens[start:start + window]
                    out.append((row, doc_id, start, len(part), zlib.crc32(part.tobytes()), len(tokens)))
                    row += 1
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 6)],
                                  ["piece", "doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def _pack_remainders(window: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in key_runs(batches, ["pack"]):
            place, offset = pack(pieces["length"].to_numpy(), window)
            # The piece number that comes first in a window names the sequence.
            number = pieces["piece"].to_numpy()
            name = np.zeros(int(place.max()) + 1, np.int64)
            first = offset == 0
            name[place[first]] = number[first]
            table = pieces.drop_columns(["pack", "piece"]).append_column("sequence_id", pa.array(name[place]))
            yield from table.append_column("offset", pa.array(offset)).combine_chunks().to_batches()
    return packed


def pack_documents(docs: DataFrame, definition: str, window: int = WINDOW,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Lay all documents out in sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``definition`` is the tokenizer's JSON text (one that drops white space and
    ignores case, see ``tokens``).  Each document's ids are followed by
    ``end_id``; a missing or empty text has only that one.

    Returns a row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (ids before it there).  Rows
    that repeat a document are packed as often as they occur.
    """
    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(definition, window, end_id),
        "piece long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    whole = pieces.where(F.col("length") == window).withColumn("sequence_id", F.col("piece")) \
        .withColumn("offset", F.lit(0).cast("long")).drop("piece")
    rest = pieces.where(F.col("length") < window)
    packs = max(1, -(-rest.count() // PACK_PIECES))
    rest = (rest.withColumn("pack", F.pmod(F.xxhash64("piece"), F.lit(packs)))
            .repartition(packs, "pack").sortWithinPartitions("pack")
            .mapInArrow(_pack_remainders(window), whole.schema))
    return whole.unionByName(rest)


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file's text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
