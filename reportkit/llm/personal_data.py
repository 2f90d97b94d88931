"""Find personal data, by fixed rules and by contexts learned from the corpus.

Fixed rules find e-mail addresses, IP addresses, payment cards and phone numbers.
They, and keys written as long hexadecimal strings, are the seeds.  Every word
with a digit is a possible identifier; the two words before it are its lexical
pattern.  Patterns and identifiers form a graph that Spark scores in turns: a
pattern is worth the average of its identifiers, an identifier the best of its
patterns.  Patterns that end up trusted find the identifiers no rule describes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reportkit.llm.stored import release_unused, stored
from reportkit.session import read_table

KINDS = ("email", "ip", "card", "phone", "id")      # the last one is found by context
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where its first run of characters does, so no run is read twice.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
IDENTIFIER = re.compile(r"[A-Za-z0-9_/+=:@.-]{8,}+")
KEY = re.compile(r"[0-9a-fA-F]{32,}+")
CONTEXT_CHARACTERS = 80
TURNS = 3
MIN_IDENTIFIERS = 5       # different ones that a trusted pattern has
MIN_WORTH = 0.8

SPAN = "struct<start:int,kind:int,end:int>"
FOUND = (f"row long, doc_id long, mark long, spans array<{SPAN}>, "
         f"candidates array<struct<pattern:string,identifier:string,seed:boolean,start:int,end:int>>")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything the fixed rules find, in code points, in order."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    if DIGIT.search(text):
        for match in IP.finditer(text):
            if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in match[0].split(".")):
                spans.append((match.start(), 1, match.end()))
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((match.start(), 2, match.end()))
        for match in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(match[0])) <= 15:
                spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def _pattern(text: str, start: int) -> str:
    words = text[max(0, start - CONTEXT_CHARACTERS):start].lower().split()[-2:]
    return DIGIT.sub("0", " ".join(words)).strip("\"'")


def _candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[str, str, bool, int, int]]:
    """Possible identifiers with their patterns; the spans of the rules are seeds."""
    for start, _, end in spans:
        yield _pattern(text, start), text[start:end], True, start, end
    following = iter([*spans, (len(text) + 1, 0, len(text) + 1)])
    start, _, end = next(following)
    for match in IDENTIFIER.finditer(text):
        while end <= match.start():
            start, _, end = next(following)
        if match.end() <= start and DIGIT.search(match[0]):
            yield (_pattern(text, match.start()), match[0], KEY.fullmatch(match[0]) is not None,
                   match.start(), match.end())


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        spans, candidates = [], []
        for text in batch["text"].to_pylist():
            text = text or ""
            own = rule_spans(text)
            spans.append([dict(zip(("start", "kind", "end"), s)) for s in own])
            candidates.append([dict(zip(("pattern", "identifier", "seed", "start", "end"), c))
                               for c in _candidates(text, own)] if own or DIGIT.search(text) else [])
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        candidate = pa.struct([("pattern", pa.string()), ("identifier", pa.string()), ("seed", pa.bool_()),
                               ("start", pa.int32()), ("end", pa.int32())])
        yield pa.record_batch([pa.array(range(row, row + len(spans)), pa.int64()), batch["doc_id"], batch["mark"],
                               pa.array(spans, pa.list_(span)), pa.array(candidates, pa.list_(candidate))],
                              ["row", "doc_id", "mark", "spans", "candidates"])
        row += len(spans)


def trusted_patterns(candidates: DataFrame) -> DataFrame:
    """Patterns whose identifiers are known or stand in other trusted patterns.

    An identifier is worth as much to a pattern as the best of the other patterns
    it stands in, so no pattern vouches for itself.

    ``candidates`` has ``pattern``, ``identifier`` and ``seed``.
    """
    edges = stored(candidates.where("pattern <> ''").groupBy("pattern", "identifier").agg(
        F.max(F.col("seed").cast("double")).alias("seed")), "pattern-edges")
    # Every turn reads these several times.
    edges = stored(edges.join(edges.groupBy("identifier").agg(F.max("seed").alias("known")), "identifier")
                   .select("pattern", "identifier", "known"), "known-identifiers")
    worth = edges.withColumn("worth", F.col("known"))
    for turn in range(TURNS):
        patterns = worth.groupBy("pattern").agg(
            F.avg("worth").alias("pattern_worth"), F.count("*").alias("identifiers"))
        patterns = stored(patterns.where(F.col("identifiers") >= MIN_IDENTIFIERS), "patterns")
        release_unused(candidates.sparkSession)
        if turn < TURNS - 1:
            judged = edges.join(patterns, "pattern")
            best = judged.groupBy("identifier").agg(F.max(F.struct("pattern_worth", "pattern")).alias("best"))
            second = (judged.join(best, "identifier").where(F.col("pattern") != F.col("best.pattern"))
                      .groupBy("identifier").agg(F.max("pattern_worth").alias("second")))
            others = F.when(F.col("pattern") == F.col("best.pattern"), F.col("second")).otherwise(F.col("best.pattern_worth"))
            worth = (edges.join(best.join(second, "identifier", "left"), "identifier", "left")
                     .select("pattern", "identifier", F.greatest("known", F.coalesce(others, F.lit(0.0))).alias("worth")))
    return patterns.where(F.col("pattern_worth") >= MIN_WORTH).select("pattern")


def _all_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``mark`` (a hash of the text) and ``spans`` of every row."""
    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"),
                               "text").mapInArrow(_find, FOUND), "personal-data")
    candidates = found.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    kind = F.lit(KINDS.index("id")).alias("kind")
    learned = (candidates.join(trusted_patterns(candidates), "pattern").groupBy("row")
               .agg(F.collect_list(F.struct("start", kind, "end")).alias("learned")))
    # What a fixed rule has found has its span already.
    extra = F.filter(F.coalesce("learned", F.array().cast(f"array<{SPAN}>")),
                     lambda x: ~F.exists("spans", lambda s: s["start"] == x["start"]))
    return found.join(learned, "row", "left").select(
        "doc_id", "mark", F.array_sort(F.concat("spans", extra)).alias("spans"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per input row: ``doc_id`` and ``spans``, an array of
    (``start``, ``kind``, ``end``) in code points, end exclusive, sorted; ``kind``
    counts in ``KINDS``.  Spans of different rules may overlap; those found by
    context never overlap others.  A missing text has none.
    """
    return _all_spans(docs).drop("mark")


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


@F.arrow_udf(StringType())
def _redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, done = [], 0
        for span in found or ():
            if span["start"] >= done:
                parts += [text[done:span["start"]], f"<{KINDS[span['kind']].upper()}>"]
            done = max(done, span["end"])
        out.append("".join([*parts, text[done:]]) if parts else text)
    return pa.array(out, pa.string())


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``<EMAIL>``.

    All columns stay.  Texts without personal data, and missing ones, are unchanged.
    """
    spans = (_all_spans(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "mark"])
             .select(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark"), F.col("spans").alias("_spans")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_mark"))
    redacted = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(_redacted("text", "_spans"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    return rows.join(spans, same, "left").select(F.col("row").withField("text", redacted).alias("row")).select("row.*")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def run_find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and spans."""
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("id"))
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[_count(kind).alias(f"n_{kind}") for kind in KINDS if kind != "id"],
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
