"""Cut passages that occurred earlier in the corpus.

A passage counts as repeated when ``length`` consecutive words also start at
an earlier place: in a document with a smaller id, or earlier in the same one.

Words are dealt to shards by content.  Of the five-word groups in a window of
``length`` words, the one with the smallest hash is the window's anchor, so
equal windows have equal anchors wherever they stand.  Neighbouring windows
with one anchor form a segment.  Segments whose anchor occurs once hold nothing
repeated and are dropped; equal segments are indexed once, at their first
place, and each later copy is repeated throughout.  Each shard then builds an
FM-index of its segments and streams them through it: a backward search over a
wavelet matrix keeps the matching statistics, cut off at ``length`` words, and
reports the windows whose earliest match stands before them.

Skew.  A passage in very many documents is one segment.  Its edges differ by
document and would all meet in one shard, so segments of anchors with very many
different ones are split into windows.  These are compared by their hashes: the
smallest place of each is aggregated, and the others are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.fm_index import PassageIndex
from reportkit.llm.runs import key_runs
from reportkit.llm.stored import stored
from reportkit.llm.words import MULTIPLIER, Words, mix, read_words, window_hashes
from reportkit.session import read_table

MIN_WORDS = 20
ANCHOR_WORDS = 5
SHARD_SEGMENTS = 30_000
HOT_SEGMENTS = 3_000      # different segments of one anchor, above which windows are compared singly
NO_ID = (1 << 63) - 1     # stands for a missing doc_id, after all others


def _anchors(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the smallest word group in each window; the first of equals."""
    width = length - ANCHOR_WORDS + 1
    value = window_hashes(hashes, ANCHOR_WORDS)
    place, covered = np.arange(len(value)), 1
    while covered < width:
        step = min(covered, width - covered)
        later = value[step:] < value[:-step]
        value = np.where(later, value[step:], value[:-step])
        place = np.where(later, place[step:], place[:-step])
        covered += step
    return value, place


def _segments(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch["doc_id"].to_numpy(), batch["mark"].to_numpy()
            for words in read_words(batch["text"]):
                hashes = words.hashes()
                if len(hashes) < length:
                    continue
                value, place = _anchors(hashes, length)
                window = window_hashes(hashes, length)
                text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                at = np.flatnonzero(text[:len(window)] == text[length - 1:])
                if not len(at):
                    continue
                new = np.ones(len(at), bool)
                new[1:] = (place[at[1:]] != place[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
                first = np.flatnonzero(new)
                windows = np.diff(np.append(first, len(at)))
                begin, end = at[first], at[first + windows - 1]
                content = mix(window[begin] * MULTIPLIER + window[end] + windows.astype(np.uint64))
                row = text[begin]
                yield pa.record_batch(
                    [value[begin].view(np.int64), content.view(np.int64), ids[words.row + row], marks[words.row + row],
                     (begin - words.first[row]).astype(np.int32), windows.astype(np.int32)],
                    ["anchor", "segment", "doc_id", "mark", "start", "windows"])
    return find


def _segment_words(length: int):
    """The words of wanted segments; for hot anchors, a hash of each window instead."""
    def rows(words: Words, wanted: list) -> Iterator[tuple]:
        hashes = words.hashes()
        for text, segments in enumerate(wanted):
            own = hashes[words.first[text]:words.first[text + 1]]
            for segment in segments:
                start, windows = segment["start"], segment["windows"]
                part = own[start:start + windows + length - 1]
                if not segment["hot"]:
                    yield segment["anchor"], None, start, text, part.view(np.int64)
                    continue
                for i, window in enumerate(window_hashes(part, length).view(np.int64)):
                    yield segment["anchor"], int(window), start + i, text, None

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, segments = batch["doc_id"].to_numpy(), batch["mark"].to_numpy(), batch["segments"]
            for words in read_words(batch["text"]):
                n = len(words.first) - 1
                found = list(rows(words, segments.slice(words.row, n).to_pylist()))
                if found:
                    anchors, windows, starts, texts, parts = zip(*found)
                    rows_at = words.row + np.array(texts)
                    yield pa.record_batch(
                        [pa.array(anchors, pa.int64()), pa.array(windows, pa.int64()), ids[rows_at], marks[rows_at],
                         pa.array(starts, pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                        ["anchor", "window", "doc_id", "mark", "start", "words"])
    return extract


def _earlier_matches(length: int):
    """Windows of each shard's segments that occur earlier in the shard, as word spans."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in key_runs(batches, ["shard"]):
            doc, mark = shard["doc_id"].to_numpy(), shard["mark"].to_numpy()
            start = shard["start"].to_numpy().astype(np.int64)
            column = shard["words"].combine_chunks()
            sizes = np.diff(column.offsets.to_numpy())
            _, numbers = np.unique(column.flatten().to_numpy(), return_inverse=True)
            ends = np.cumsum(sizes + 1) - 1       # places of the closing zeros
            text = np.zeros(len(numbers) + len(sizes), np.int64)
            inside = np.ones(len(text), bool)
            inside[ends] = False
            text[inside] = numbers + 1
            index = PassageIndex(text, length)

            # Places in corpus order, and the earliest of each group of equal windows.
            owner = np.repeat(np.arange(len(sizes)), sizes + 1)
            offset = np.arange(len(text)) - (ends - sizes)[owner] + start[owner]
            order = np.lexsort((offset, mark[owner], doc[owner]))
            changed = np.zeros(len(text), bool)
            for part in (doc[owner], mark[owner], offset):
                changed[1:] |= part[order][1:] != part[order][:-1]
            place = np.empty(len(text), np.int64)
            place[order] = np.cumsum(changed)
            earliest = np.minimum.reduceat(place[index.suffixes], index.group_starts)

            # All segments are read from their last word back, one word a step.
            live = np.arange(len(sizes))
            low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(text))
            hits = []
            for step in range(1, int(sizes.max()) + 1):
                reading = sizes[live] >= step
                live, low, high = live[reading], low[reading], high[reading]
                at = ends[live] - step
                low, high = index.extend(text[at], low, high)
                if step >= length:
                    low, high = index.shorten(low)
                    hits.append(at[earliest[index.group[low]] < place[at]])
            hit = np.sort(np.concatenate(hits)) if hits else np.empty(0, np.int64)
            yield pa.record_batch([doc[owner[hit]], mark[owner[hit]], offset[hit].astype(np.int32),
                                   (offset[hit] + length).astype(np.int32)], ["doc_id", "mark", "start", "end"])
    return search


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            words = (text or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            for span in spans or ():
                gone[min(span["start"], len(words))] += 1
                gone[min(span["end"], len(words))] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            kept = [w for w, g in zip(words, gone) if not g] if gone.any() else words
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        n, removed, texts = zip(*out) if out else ([], [], [])
        yield pa.record_batch([batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def cut_repeated_passages(docs: DataFrame, length: int = MIN_WORDS) -> DataFrame:
    """Remove every word that lies in a repeated passage of ``length`` words or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Repeats
    are judged on the texts as given, so a passage stays where it occurs first.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the words left, joined by one space (empty for a missing text).
    Rows that share a ``doc_id`` but not the text are documents of their own, in
    the order of a hash of the text, and so are rows without an id, which come
    last.  Rows equal in both count as one document and are no copies of one another.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.xxhash64("text").alias("mark"), "text")
    found = stored(docs.mapInArrow(
        _segments(length), "anchor long, segment long, doc_id long, mark long, start int, windows int"), "segments")
    # Stored before they are joined, so that the join may split or broadcast a common anchor.
    repeated = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    found = stored(found.join(repeated, "anchor"), "repeated-segments")
    first = stored(found.groupBy("anchor", "segment").agg(
        F.min(F.struct("doc_id", "mark", "start")).alias("place"), F.first("windows").alias("windows")),
        "first-segments")
    later = (found.join(first.select("anchor", "segment", "place"), ["anchor", "segment"])
             .where("struct(doc_id, mark, start) > place")
             .select("doc_id", "mark", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end")))

    several = stored(first.groupBy("anchor").count().where("count > 1"), "varied-anchors")
    wanted = (first.join(several, "anchor")
              .select("place.doc_id", "place.mark", F.struct("anchor", F.col("place.start").alias("start"), "windows",
                                               (F.col("count") > HOT_SEGMENTS).alias("hot")).alias("segment"))
              .groupBy("doc_id", "mark").agg(F.collect_list("segment").alias("segments")))
    words = stored(docs.join(wanted, ["doc_id", "mark"]).mapInArrow(
        _segment_words(length),
        "anchor long, window long, doc_id long, mark long, start int, words array<long>"), "segment-words")
    windows = words.where("window is not null").drop("words")
    earliest = (windows.groupBy("anchor", "window")
                .agg(F.min(F.struct("doc_id", "mark", "start")).alias("place"), F.count("*").alias("count"))
                .where("count > 1").drop("count"))
    again = (windows.join(earliest, ["anchor", "window"]).where("struct(doc_id, mark, start) > place")
             .select("doc_id", "mark", "start", (F.col("start") + length).alias("end")))

    words = words.where("window is null").drop("window")
    shards = max(1, -(-words.count() // SHARD_SEGMENTS))
    matched = (words.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
               .repartition(shards, "shard").sortWithinPartitions("shard")
               .mapInArrow(_earlier_matches(length), "doc_id long, mark long, start int, end int"))
    spans = (later.union(again).union(matched).groupBy("doc_id", "mark")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (docs.join(spans, ["doc_id", "mark"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def run_cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their repeated passages, as counts and a digest of the kept words."""
    cut = cut_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
