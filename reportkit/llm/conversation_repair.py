"""Repair conversations whose turns are missing, empty, repeated or out of turn.

A sound conversation may open with the system and then alternates between user
and assistant, who has the last word.  Turns may be kept, given to the other
speaker or deleted, and empty turns inserted; the cheapest edits win.

A conversation is read as a string with one symbol per turn, for its speaker and
its fault.  What a symbol does is a small matrix: the least cost of getting from
each state of the grammar to each other one, with the edits that cost it.  Whole
stretches multiply likewise, in min-plus algebra.  Conversations repeat the same
stretches over and over, so each task first compresses all of its strings by
Re-Pair, which makes the most frequent pair of symbols a new one until pairs are
rare.  Each such rule is multiplied out once, from the bottom up, and shared by
all conversations that hold it.

Turns are sorted by conversation and stream through the tasks, which keep one
byte of each; texts are only read one at a time.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE_COST, REASSIGN_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
# Faults.  A symbol is 4 * speaker + fault; speakers are system, user, assistant and any other.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SYMBOLS = 16
# States of the grammar: nothing said, system said, user said, assistant said.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
LEGAL_PAIRS = [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]   # of speakers: su, ua, au
RARE = 256                # pairs rarer than one in so many symbols stay as they are
BATCH_TURNS = 100_000     # compressed together
NO_ID = (1 << 63) - 1     # stands for a missing conv_id
ANY_WORD = r"[^\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\f\r"


class Rope:
    """Edits as text that is only put together where it is read."""

    __slots__ = ("left", "right")

    def __init__(self, left: Rope | str, right: Rope | None = None):
        self.left, self.right = left, right

    def __str__(self) -> str:
        if self.right is not None:
            self.left, self.right = str(self.left) + str(self.right), None
        return self.left


# From one state to another: the cost and the edits.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _better(matrix: Matrix, way: tuple[int, int], cost: int, edits: Rope) -> None:
    """Keep the cheaper edits, of equally cheap ones the first in ASCII order."""
    known = matrix.get(way)
    if known is None or cost < known[0] or cost == known[0] and str(edits) < str(known[1]):
        matrix[way] = cost, edits


def _product(first: Matrix, second: Matrix) -> Matrix:
    out: Matrix = {}
    for (begin, middle), (cost, edits) in first.items():
        for end in range(4):
            if (middle, end) in second:
                more, rest = second[middle, end]
                _better(out, (begin, end), cost + more, Rope(edits, rest))
    return out


def _insertions() -> Matrix:
    """Any number of inserted turns; more than two never pay."""
    none: Matrix = {(s, s): (0, Rope("")) for s in NEXT}
    one: Matrix = none | {(s, t): (INSERT_COST, Rope("I")) for s, t in NEXT.items()}
    return _product(one, one)


def _symbol_matrix(symbol: int) -> Matrix:
    speaker, fault = divmod(symbol, 4)
    edit: Matrix = {(s, s): (DELETE_COST, Rope("D")) for s in NEXT}
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, following in NEXT.items():
            _better(edit, (state, following), REASSIGN_COST + extra, Rope("R"))
            if speaker == following - 1:
                _better(edit, (state, following), extra, Rope("K"))
        if speaker == 0:
            _better(edit, (START, SYSTEM), extra, Rope("K"))
    return _product(_insertions(), edit)


def compress(text: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace frequent pairs of symbols by new ones; negative symbols are never paired.

    Returns the shorter text and the pair behind each new symbol, from ``SYMBOLS`` on.
    """
    text, rules = text.astype(np.int64), []
    while len(text) > 1:
        size = SYMBOLS + len(rules)
        pairs = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] * size + text[1:], size * size)
        counts = np.bincount(pairs, minlength=size * size + 1)[:-1]
        best = int(counts.argmax())
        if counts[best] < max(2, len(text) // RARE):
            break
        at = np.flatnonzero(pairs == best)
        if best // size == best % size:           # in a row of one symbol, every other pair
            begins = np.ones(len(at), bool)
            begins[1:] = np.diff(at) > 1
            run = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        text[at] = size
        text = np.delete(text, at + 1)
        rules.append(divmod(best, size))
    return text, rules


def cheapest_edits(conversations: list[np.ndarray]) -> list[tuple[int, str]]:
    """The cost and the edits of each conversation, given as symbols."""
    text = np.concatenate([part for c in conversations for part in (c, [-1])]).astype(np.int64) \
        if conversations else np.empty(0, np.int64)
    text, rules = compress(text)
    matrices = [_symbol_matrix(s) for s in range(SYMBOLS)]
    for left, right in rules:
        matrices.append(_product(matrices[left], matrices[right]))
        for _, edits in matrices[-1].values():
            str(edits)

    def whole(part: np.ndarray) -> Matrix:
        if len(part) == 1:
            return matrices[part[0]]
        half = len(part) // 2
        return _product(whole(part[:half]), whole(part[half:]))

    ends, begin, known, out = np.flatnonzero(text < 0), 0, {}, []
    for end in ends:
        part = text[begin:end]
        key = part.tobytes()
        if key not in known:
            matrix = _product(whole(part), _insertions()) if len(part) else _insertions()
            cost, edits = min((matrix[START, end_state] for end_state in (START, ASSISTANT)
                               if (START, end_state) in matrix), key=lambda way: (way[0], str(way[1])))
            known[key] = cost, str(edits)
        out.append(known[key])
        begin = end + 1
    return out


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, int]]:
    """Each conversation of sorted turns: its id, its symbols and the missing turn numbers."""
    owner, parts, first, last, numbers = None, [], None, None, 0

    def finished():
        return owner, np.concatenate(parts), last - first + 1 - numbers if numbers else 0

    for batch in batches:
        ids, symbols = batch["conv"].to_numpy(), batch["symbol"].to_numpy()
        turns = batch["turn"]
        edges = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for begin, end in zip(edges, edges[1:]):
            if begin == end:
                continue
            if ids[begin] != owner:
                if parts:
                    yield finished()
                owner, parts, first, last, numbers = int(ids[begin]), [], None, None, 0
            parts.append(symbols[begin:end].astype(np.int8))
            known = turns.slice(begin, end - begin).drop_null().to_numpy()
            if len(known):
                numbers += int((np.diff(known) > 0).sum()) + int(known[0] != last)
                first, last = int(known[0]) if first is None else first, int(known[-1])
    if parts:
        yield finished()


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def report(found: list[tuple[int, np.ndarray, int]]) -> pa.RecordBatch:
        rows = []
        for (conv, symbols, gaps), (cost, audit) in zip(found, cheapest_edits([s for _, s, _ in found])):
            faults, speakers = Counter((symbols % 4).tolist()), symbols // 4
            illegal = int((~np.isin(speakers[:-1] * 4 + speakers[1:], LEGAL_PAIRS)).sum())
            rows.append((conv, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, audit))
        return pa.record_batch([pa.array(c) for c in zip(*rows)],
                               ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    waiting, turns = [], 0
    for conversation in _conversations(batches):
        waiting.append(conversation)
        turns += len(conversation[1])
        if turns >= BATCH_TURNS:
            yield report(waiting)
            waiting, turns = [], 0
    if waiting:
        yield report(waiting)


def _conv() -> Column:
    return F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv")


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _numbered(turns: DataFrame) -> DataFrame:
    """Conversation, turn number and a hash of speaker and text, which also orders turns of one number."""
    return turns.select(_conv(), F.col("turn").cast("long").alias("turn"),
                        F.xxhash64(_text("role"), _text("text")).alias("content"), _text("role").alias("role"),
                        _text("text").alias("text"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Report the faults of each conversation and the cheapest edits that mend it.

    ``turns`` needs ``conv_id``, ``turn`` (whole numbers), ``role`` and ``text``;
    other columns are ignored.  Turns are taken by number, those without one first,
    and turns of one number in a fixed order.  Roles count by their first letter.

    Returns a row per ``conv_id``: ``gaps`` (numbers missing between the first and
    the last), how many turns are ``blank``, ``duplicate`` (speaker and text were
    there before) or ``truncated`` (no closing mark), each turn counted for its
    first fault; ``illegal`` neighbours; the ``cost`` of the edits; and ``audit``,
    a letter per edit: K keep, R give to the speaker whose turn it is, D delete, I
    insert an empty turn.  Blank and duplicate turns are always deleted.  Rows
    without a ``conv_id`` are one conversation; missing roles and texts are empty.
    """
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    closing = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    same = Window.partitionBy("conv", "content").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(F.col("blank"), BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(F.col("truncated"), TRUNCATED).otherwise(SOUND))
    return (_numbered(turns).select("conv", "turn", "content", speaker.alias("speaker"),
                                    (~F.col("text").rlike(ANY_WORD)).alias("blank"),
                                    (~closing.isin(*".!?")).alias("truncated"))
            .repartition("conv").withColumn("symbol", F.col("speaker") * 4 + fault)
            .sortWithinPartitions("conv", F.asc_nulls_first("turn"), "content").select("conv", "turn", "symbol")
            .mapInArrow(_audit, "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                "cost long, audit string")
            .select(F.nullif("conv", F.lit(NO_ID)).alias("conv_id"), "gaps", "blank", "duplicate", "truncated",
                    "illegal", "cost", "audit"))


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after their edits; each conversation begins with a row that holds its audit."""
    audit, at, place, speaker = "", 0, 0, "user"

    def said(conv: int, turn: int | None, role: str, text: str) -> tuple:
        nonlocal place, speaker
        place, speaker = place + 1, "assistant" if role.startswith("u") else "user"
        return conv, place - 1, turn, role, text

    def inserted(conv: int) -> Iterator[tuple]:
        nonlocal at
        while audit[at:at + 1] == "I":
            at += 1
            yield said(conv, None, speaker, "")

    for batch in batches:
        out = []
        for conv, header, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "audit", "turn", "role", "text"))):
            if header is not None:
                audit, at, place, speaker = header, 0, 0, "user"
            else:
                letter, at = audit[at], at + 1
                if letter != "D":
                    out.append(said(conv, turn, role if letter == "K" else speaker, text))
            out.extend(inserted(conv))
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (
                pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                ["conv_id", "place", "turn", "role", "text"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    owner, digest = None, None
    for batch in batches:
        out = []
        for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or conv != owner:
                if digest:
                    out.append((owner, digest.hexdigest()))
                owner, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out)], ["conv_id", "sha256"])
    if digest:
        yield pa.record_batch([[owner], [digest.hexdigest()]], ["conv_id", "sha256"])


def _edited(turns: DataFrame, audits: DataFrame) -> DataFrame:
    headers = audits.select(_conv(), "audit")
    return (_numbered(turns).unionByName(headers, allowMissingColumns=True).repartition("conv")
            .sortWithinPartitions("conv", F.col("audit").isNull(), F.asc_nulls_first("turn"), "content")
            .mapInArrow(_edit, "conv_id long, place long, turn long, role string, text string"))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Carry out the edits that ``audit_conversations`` found for the same ``turns``.

    Returns the turns left: ``conv_id``, ``place`` (from 0, without gaps), ``turn``
    (NULL if inserted), ``role`` and ``text``.
    """
    return _edited(turns, audits).withColumn("conv_id", F.nullif("conv_id", F.lit(NO_ID)))


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines.

    A digest reads a conversation from first to last, so its turns pass through one
    task, which holds none of them.  Returns ``conv_id`` and ``sha256``; conversations
    without turns left have no row.
    """
    return (_edited(turns, audits).mapInArrow(_digest, "conv_id long, sha256 string")
            .withColumn("conv_id", F.nullif("conv_id", F.lit(NO_ID))))
