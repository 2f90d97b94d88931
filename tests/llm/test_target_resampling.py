"""The draw towards a target against a plain sort, on small invented texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reportkit.llm import target_resampling
from reportkit.llm.target_resampling import KEYS, last_of_first, resample_to_target

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def buckets_of(text):
    w = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return [zlib.crc32(x.encode()) % 10000 for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]


def plain_draw(docs, target, percent):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(buckets_of(text))
    for text in target:
        wanted.update(buckets_of(text))
    scale = (corpus.total() + 10000) / (wanted.total() + 10000)
    rows = []
    for doc, text in docs:
        found = buckets_of(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) / (corpus[b] + 1) * scale)) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        rows.append((doc, len(found), weight, weight + noise))
    long_enough = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    first = long_enough[:percent * len(long_enough) // 100]
    return Counter(rows), [(*r, n) for n, r in enumerate(first, 1)]


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_draw_matches_a_sort(spark, percent):
    pick = random.Random(2)
    vocabulary = ["".join(pick.choices("abcdeß9", k=pick.randint(1, 7))) for _ in range(300)]
    docs = [(i, " ".join(pick.choices(vocabulary[i % 3 * 80:], k=pick.choice([3, 19, 20, 90])))) for i in range(150)]
    docs += [(None, None), (None, docs[5][1]), (3, ""), (4, "Q" * 5000 + " q" * 40), (5, "y " * 9000), docs[8], docs[8]]
    target = [None, "", *(" ".join(pick.choices(vocabulary[160:], k=30)) for _ in range(20))]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, key string")
    rows = resample_to_target(table, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
    everything, drawn = plain_draw(docs, target, percent)
    assert Counter(tuple(r)[:4] for r in rows) == everything
    assert sorted((tuple(r) for r in rows if r.rank), key=lambda r: r[4]) == drawn


def test_draw_from_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample_to_target(none, none).collect() == []


@pytest.mark.parametrize("count", [1, 2, 777, 3999, 4000])
def test_selection_finds_each_place(spark, count, monkeypatch):
    monkeypatch.setattr(target_resampling, "REWRITE", 2)
    rows = spark.range(4000, numPartitions=7).select(
        (F.pmod(F.col("id") * 37, F.lit(11)) - 5).alias("key"), (F.col("id") % 13).alias("id"), F.col("id").alias("place"))
    want = sorted((i * 37 % 11 - 5, i % 13, i) for i in range(4000))
    assert last_of_first(rows.select(*KEYS), count) == want[count - 1]
