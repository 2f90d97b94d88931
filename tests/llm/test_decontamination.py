"""Benchmark items in documents against a set of all windows, on small invented texts."""

import random
import re

import pytest

from reportkit.llm.decontamination import find_benchmark_items

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def all_windows(docs, items, length=10):
    """The expected rows, from every window of every item."""
    windows = {}
    for item, text in items:
        w = words_of(text)
        n = min(length, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words_of(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=repr)


def found_in(spark, docs, items):
    docs = spark.createDataFrame([(*d, 1, "clash") for d in docs], "doc_id long, text string, mark int, words string")
    items = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, window string")
    rows = find_benchmark_items(docs, items).collect()
    assert all(all(0 <= s.start < s.end <= r.n_words for s in r.spans) for r in rows)
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows), key=repr)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdé1", k=pick.randint(1, 5))) for _ in range(120)]
    items = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([9, 10, 11, 25, 60])))) for i in range(25)]
    docs = []
    for i in range(60):
        w = pick.choices(vocabulary, k=pick.choice([0, 5, 30, 200]))
        source = pick.choice(items)[1].split()
        begin = pick.randrange(len(source))
        piece = source[begin:begin + pick.choice([8, 9, 10, 12, 40])]
        at = pick.randint(0, len(w))
        docs.append((i, ", ".join(w[:at] + [x.upper() if i % 2 else x for x in piece] + w[at:])))
    return docs, items


def test_items_match_all_windows(spark, texts):
    docs, items = texts
    odd_docs = [(None, None), (None, items[0][1]), (None, items[1][1]), (7, ""), (7, " . "), docs[0], docs[0],
                (99, "x " * 30000 + items[3][1]), (98, "a A a " * 50)]
    odd_items = [(None, items[5][1]), (40, None), (41, "?!"), (42, "a"), (43, "a a a a a a a a a a a"), items[2],
                 (44, items[2][1]), (45, "É b")]
    want = all_windows(docs + odd_docs, items + odd_items)
    assert found_in(spark, docs + odd_docs, items + odd_items) == want
    assert 10 < sum(r[2] > 0 for r in want)


def test_nine_shared_words_are_no_hit(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = [(1, " ".join(f"w{i}" for i in range(4, 13))), (2, " ".join(f"w{i}" for i in range(4, 14)))]
    assert [r[2] for r in found_in(spark, docs, [(1, item)])] == [0, 10]


def test_empty_tables(spark, texts):
    docs, items = texts
    assert found_in(spark, [], items) == []
    assert found_in(spark, docs, []) == all_windows(docs, [])
