"""Each operator on small rows against a brute-force version, with odd rows among them."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reportkit.llm import (approximate_search, exact_search, licenses, mixing, near_duplicates, packing,
                           personal_data, quality, repeated_passages, sharding)
from reportkit.llm.components import connected
from reportkit.llm.tokens import WordTokens, text_ids
from reportkit.llm.words import read_words

# Extra columns whose names the operators use inside.
SCHEMA = ("doc_id long, text string, source string, lang string, size string, hash string, "
          "spans string, set_id string, shard string, score string, rows string, copies string")


def made_up_texts(seed=5, count=60):
    """Invented words; some texts are edited copies of earlier ones, some share a passage."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(400)]
    passage = pick.choices(vocabulary, k=30)
    texts = []
    for i in range(count):
        words = pick.choices(vocabulary, k=pick.choice([3, 40, 120, 300]))
        if texts and i % 3 == 0:
            words = pick.choice(texts).split()
            for _ in range(pick.choice([0, 1, 3])):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
        if i % 5 == 0:
            words[len(words) // 2:len(words) // 2] = passage
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", "  \n ", "one", "One", "a b c d", "x " * 20000, *made_up_texts()]
    out = [(i, t, [None, "a", "b", "ß"][i % 4], ["en", None][i % 2]) for i, t in enumerate(texts)]
    return [*out, out[10], (None, texts[12], "a", "en")]     # a repeated row, and a missing id


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, *["clash"] * 8) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(docs, rows, percent):
    sets = []
    for _, text, *_ in rows:
        w = words_of((text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
                for g in group}
    want = sorted(((r[0], len(s), smallest[g], r[0] == smallest[g]) for r, s, g in zip(rows, sets, group)), key=str)
    got = sorted((tuple(r) for r in near_duplicates.near_duplicates(docs, percent).collect()), key=str)
    assert got == want
    assert len(set(group)) < len(rows) - 10


def test_corpus_keeps_one_of_texts_that_are_80_percent_alike(spark):
    words = [f"w{i}" for i in range(104)]
    near = [*words[:93], *(f"v{i}" for i in range(11))]      # 89 of 111 shingles in common
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()] == [1]
    assert near_duplicates.near_duplicates(table).where("kept").count() == 1
    assert near_duplicates.near_duplicates(table, 85).where("kept").count() == 2


def test_corpus_judges_rows_without_or_with_a_shared_id_by_their_texts(spark):
    one, two, three, four = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, one), (None, one + " more"), (None, two), (None, two + " more"), (None, three),
            (7, one + " again"), (7, four), (7, four + " more"), (7, four), (None, None), (8, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()]
    of = [(r[0], (r[1] or "-")[:1]) for r in kept]
    assert sorted(of, key=str) == sorted([(1, "a"), (None, "b"), (None, "c"), (7, "d"), (None, "-"), (8, "-")], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected(links).collect()} == {(i, 1) for i in range(1, 41)} | {(90, 90), (100, 90)}


@pytest.mark.parametrize("hot", [0, 3000])
def test_repeated_passages_match_a_set_of_windows(docs, rows, hot, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_SEGMENTS", hot)
    first, want = {}, []
    numbered = [(r[0] if r[0] is not None else 1 << 62, words_of(r[1])) for r in rows]
    for doc, w in numbered:
        for i in range(len(w) - 19):
            key = tuple(w[i:i + 20])
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    for (doc, w), row in zip(numbered, rows):
        gone = {k for i in range(len(w) - 19) if first[tuple(w[i:i + 20])] < (doc, i) for k in range(i, i + 20)}
        want.append((row[0], len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    got = [tuple(r) for r in repeated_passages.cut_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_common_passage_does_not_fill_one_shard(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_SEGMENTS", 10)
    search = repeated_passages._earlier_matches

    def bounded(length):
        own = search(length)

        def run(batches):
            held = list(batches)
            assert sum(b.num_rows for b in held) <= 10
            yield from own(held)
        return run

    monkeypatch.setattr(repeated_passages, "_earlier_matches", bounded)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [(d, " ".join([*(f"a{d}x{i}" for i in range(25)), passage, *(f"b{d}x{i}" for i in range(25))]))
             for d in range(40)]
    cut = repeated_passages.cut_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in cut} == {d: 30 if d else 0 for d in range(40)}


def test_repeats_are_cut_only_from_the_row_that_has_them(spark):
    passage, *own = (" ".join(f"{x}{i}" for i in range(30)) for x in "pabcd")
    rows = [(1, passage), (None, f"{passage} {own[0]}"), (None, f"{own[1]} {own[1]}"), (7, f"{passage} {own[2]}"), (7, own[3])]
    cut = repeated_passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, passage), (None, own[0]), (None, own[1]), (7, own[2]), (7, own[3])]
    assert sorted(((r.doc_id, r.text) for r in cut), key=str) == sorted(want, key=str)


def test_mix_reaches_targets(docs, rows):
    mixed = mixing.mix_sources(docs)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    sources = defaultdict(list)
    for r in mixed.collect():
        sources[r.source].append(r)
        assert 0 <= r.copies <= 2
    assert sum(r[0].target for r in sources.values()) == pytest.approx(1.5 * sum(len(words_of(r[1])) for r in rows))
    # Weights 5, 2, 1 by code point, no source above twice its size, the rest dealt anew.
    names = sorted(sources, key=lambda n: (n is None, (n or "").encode()))
    full, open_names = {}, {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    while open_names:
        left = 1.5 * sum(r.size for own in sources.values() for r in own) - sum(full.values())
        share = {n: left * w / sum(open_names.values()) for n, w in open_names.items()}
        above = {n: 2 * sum(r.size for r in sources[n]) for n in share if share[n] > 2 * sum(r.size for r in sources[n])}
        full |= above or share
        open_names = {n: w for n, w in open_names.items() if n not in full}
    assert {n: own[0].target for n, own in sources.items()} == pytest.approx(full)
    for own in sources.values():
        taken = sum(r.size * r.copies for r in own)
        assert taken <= own[0].target + 1e-6 and own[0].target - taken <= max(r.size for r in own) / 2
    assert mixing.take_mix(docs).count() == sum(r.copies for own in sources.values() for r in own)
    assert mixing.take_mix(docs).columns == docs.columns


@pytest.fixture(scope="module")
def vectors(spark):
    random_numbers = np.random.default_rng(3)
    good = [(i, v.tolist()) for i, v in enumerate(random_numbers.normal(size=(700, 8)))]
    good += [(i, good[20][1]) for i in range(700, 900)]      # many equal vectors, so many ties
    odd = [(1000, None), (1040, [1.0, None] * 4), (1060, [float("nan")] * 8), (1080, [float("inf")] * 8), (None, [1.0] * 8)]
    return good, spark.createDataFrame(good + odd + good[:3], "vec_id long, embedding array<double>")


def best(scores, ids, own, k):
    order = np.lexsort((ids, -scores))
    return [(int(ids[i]), scores[i]) for i in order if ids[i] != own][:k]


def test_exact_search_matches_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_VECTORS", 300)
    good, table = vectors
    ids, points = np.array([i for i, _ in good]), np.floor(1024 * np.array([v for _, v in good]))
    found = defaultdict(list)
    for r in exact_search.largest_products(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert dict(found) == {int(i): best(points @ points[i], ids, i, 10) for i in ids if i % 20 == 0}


def test_approximate_search_recall_and_scores(vectors):
    good, table = vectors
    ids, points = np.array([i for i, _ in good]), np.array([v for _, v in good])
    found = defaultdict(list)
    for r in approximate_search.nearest_products(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(points[r.query_id] @ points[r.vec_id])
    want = {int(i): {v for v, _ in best(points @ points[i], ids, i, 20)} for i in ids if i % 20 == 0}
    assert {q: len(v) for q, v in found.items()} == {q: 20 for q in want}
    assert np.mean([len(want[q] & set(found[q])) / 20 for q in want]) >= 0.9


def test_searches_compare_vectors_with_their_like(spark):
    random_numbers = np.random.default_rng(5)
    points = [(i, random_numbers.normal(size=4 if i % 3 else 6).tolist()) for i in range(90)]
    table = spark.createDataFrame(points, "vec_id long, embedding array<double>")
    for search in (exact_search.largest_products, approximate_search.nearest_products):
        found = search(table, F.col("vec_id") % 10 == 0).collect()
        assert {r.query_id for r in found} == set(range(0, 90, 10))
        assert all(len(points[r.query_id][1]) == len(points[r.vec_id][1]) for r in found)


def test_searches_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (20, [2.0, 1.0]), (100, [0.0, 0.0])], "vec_id long, embedding array<double>")
    for search, others in ((exact_search.largest_products, 2), (approximate_search.nearest_products, 1)):
        assert search(few, F.col("vec_id") == 0).count() == others
        assert search(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_quality_learns_on_some_and_holds_on_others(spark):
    pick = random.Random(2)
    texts = [(i, " ".join("".join(pick.choices("abcdefgh", k=5)) + ("!!" if i % 2 else "") for _ in range(40)))
             for i in range(400)]
    table = spark.createDataFrame([*texts, (400, None), (401, ""), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(3, None), (None, 1)], "doc_id long, quality int")
    scored = quality.score_quality(table, labels).collect()
    assert len(scored) == 403 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 400]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in held) and len(held) > 40
    assert np.mean([r.predicted == 1 - r.doc_id % 2 for r in held]) > 0.95
    assert {r.score for r in quality.score_quality(table, labels.limit(0)).collect()} == {0.5}


def test_quality_training_brings_one_model_a_pass_to_the_driver(spark, monkeypatch):
    table = spark.createDataFrame([(i, f"word{i % 7} and word{i % 5}") for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    frame, fetched = type(table), []
    collect = frame.collect

    def counted(df):
        rows = collect(df)
        fetched.append(len(rows))
        return rows
    monkeypatch.setattr(frame, "collect", counted)
    quality.fit_quality(table, labels)
    assert fetched == [1] * quality.EPOCHS


def tokenizer():
    return packing.read_tokenizer()


def test_token_ids_equal_the_tokenizers(rows):
    from tokenizers import Tokenizer
    texts = [r[1] for r in rows] + ["It's a.b, C!x 3.14 it'S", "x<|endoftext|>y. <|ENDOFTEXT|>", "é. —, ¿que?", "a \x01 c\x01"]
    plain = Tokenizer.from_str(tokenizer())
    want = [e.ids for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids.tolist() for ids in text_ids(pa.array(texts, pa.string()), tokenizer())] == want


def test_packing_is_a_round_trip(docs, rows):
    ids = [np.append(x, 2).astype("<u4") for x in text_ids(pa.array([r[1] for r in rows]), tokenizer())]
    want, sequences = defaultdict(int), defaultdict(list)
    pieces = packing.pack_documents(docs, tokenizer()).collect()
    for row, tokens in zip(rows, ids):
        for start in range(0, len(tokens), 4096):
            part = tokens[start:start + 4096]
            want[row[0], start, len(part), zlib.crc32(part.tobytes()), len(tokens)] += 1
    for p in pieces:
        want[tuple(p)[:5]] -= 1
        sequences[p.sequence_id].append((p.offset, p.length))
    assert not any(want.values())
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 4096
    assert len(sequences) <= sum(map(len, ids)) // 4096 + 2


def test_window_filling_is_optimal():
    pick = random.Random(8)
    for _ in range(200):
        lengths = sorted(pick.sample(range(1, 30), 4), reverse=True)
        counts, room = [pick.randint(0, 3) for _ in lengths], pick.randint(0, 60)
        used = packing.fill_window(lengths, counts, room)
        sums = {0}
        for length, count in zip(lengths, counts):
            sums = {s + length * n for s in sums for n in range(count + 1)}
        assert all(n <= counts[i] for i, n in used.items())
        assert sum(lengths[i] * n for i, n in used.items()) == max(s for s in sums if s <= room)


def test_rules_match_plain_expressions():
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]

    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0

    pick = random.Random(4)
    for _ in range(20000):
        text = "".join(pick.choices("1234500. -+()@ab.%,é", k=pick.randint(1, 40)))
        want = sorted((m.start(), kind, m.end()) for kind, (rule, valid) in enumerate(rules)
                      for m in re.finditer(rule, text) if valid(m[0]))
        assert personal_data.rule_spans(text) == want


def test_contexts_find_identifiers_that_no_rule_describes(spark):
    # Made-up keys and member numbers.
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(30)]
    texts = [f"so the secret key {k} was set" for k in keys] + ["so the secret key QX-99-17-ZZ was set", "room QX-99-18-ZZ here", None, ""]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    redacted = {r.doc_id: r.text for r in personal_data.redact_personal_data(table).collect()}
    assert redacted[30] == "so the secret key <ID> was set" and redacted[31] == texts[31]
    assert redacted[32] is None and redacted[33] == ""
    assert personal_data.find_personal_data(table.limit(0)).count() == 0


def test_shards_are_even_and_keep_equal_texts(spark):
    pick = random.Random(6)
    rows = [(i, "w" * pick.randint(1, 400) if i % 3 else "same text", pick.choice(["en", "de", None])) for i in range(3000)]
    rows += [(None, None, None), (5, *rows[5][1:])]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 7).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and set(sizes) == set(range(7))
    assert max(sizes.values()) - min(sizes.values()) < 0.1 * np.mean(list(sizes.values()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_licenses_survive_edits(spark):
    notice = licenses.NOTICES["MIT"].replace("hereby ", "").replace("modify,", "modify and change,")
    table = spark.createDataFrame([(1, f"Hello there. {notice} Bye."), (2, None), (3, ""), (4, "Licensed under"),
                                   (5, "licensed UNDER cc by 4.0")], "doc_id long, text string")
    found = {r.doc_id: (r.license, r.first_word) for r in licenses.find_licenses(table).collect()}
    assert found == {1: ("MIT", 2), 5: ("CC-BY-4.0-reference", 0)}


def test_licenses_keep_their_versions(spark):
    texts = {"GNU General Public License, version 2": "GPL-2.0-reference",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-reference",
             "under the GNU Lesser General Public License, version 2.1": "LGPL-2.1-reference",
             "Licensed under the Apache License, Version 1.1": "Apache-1.1-reference",
             "Licensed under the Apache License, Version 2.0": "Apache-2.0-reference",
             "Mozilla Public License, version 2.0.": "MPL-2.0-reference", "All rights reserved.": "reserved",
             "GNU General Public License, version 9": None, "All our rights": None,
             licenses.NOTICES["GPL-2.0-or-later"]: "GPL-2.0-or-later", licenses.NOTICES["AGPL-3.0-or-later"]: "AGPL-3.0-or-later"}
    table = spark.createDataFrame(list(enumerate(f"Some text. {t} More." for t in texts)), "doc_id long, text string")
    found = [(r.doc_id, r.license) for r in licenses.find_licenses(table).collect()]
    assert sorted(found) == [(i, name) for i, name in enumerate(texts.values()) if name]


def test_alignment_finds_the_longest_common_sequence():
    pick = random.Random(9)
    for _ in range(200):
        template = [pick.randrange(6) for _ in range(12)]
        text = [x for x in template if pick.random() < 0.9]
        text.insert(pick.randrange(len(text) + 1), pick.randrange(6))
        lengths = np.zeros((len(template) + 1, len(text) + 1), int)
        for i, a in enumerate(template):
            for j, b in enumerate(text):
                lengths[i + 1, j + 1] = lengths[i, j] + 1 if a == b else max(lengths[i, j + 1], lengths[i + 1, j])
        found, begin, end = licenses.align(np.array(template), np.array([-1] * 12 + text), 12)
        assert found == lengths[-1, -1] and 12 <= begin < end <= 12 + len(text)


def test_corpus_stages_keep_clashing_columns_and_texts_without_words(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(1, long), (2, long + " more"), (None, None), (None, None), (None, ""), (None, ""), (3, "mail me@example.org now")]
    table = spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows],
                                  "doc_id long, text string, _doc string, _mark string, _spans string, `n.x` string")
    kept = near_duplicates.drop_copies(table)
    assert kept.columns == table.columns and sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 0, 0, 1, 3]
    redacted = corpus_pipeline.redact(spark, table, "")          # this table has no n_chars
    assert redacted.columns == table.columns
    assert [r.text for r in redacted.where("doc_id = 3").collect()] == ["mail <EMAIL> now"]


def test_no_pattern_vouches_for_itself(spark):
    # Made-up identifiers: two in five of one pattern are known, nine in ten of the other.
    rows = [("order #", f"o{i}", i % 5 < 2) for i in range(100)] + [("card ", f"c{i}", i % 10 > 0) for i in range(100)]
    table = spark.createDataFrame(rows, "pattern string, identifier string, seed boolean")
    assert [r.pattern for r in personal_data.trusted_patterns(table).collect()] == ["card "]


def test_shards_follow_metadata_and_keep_equal_texts_together(spark):
    # 400 pairs of language and length, each with five different texts that occur twice.
    texts = ["vwxyz"[i // 800] * (50 + i % 400) for i in range(4000)]
    table = spark.createDataFrame([(i, t, "abcd"[i % 4]) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    sizes, kinds, homes = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in sharding.assign_shards(table, 8).join(table, "doc_id").collect():
        sizes[r.shard] += r.size
        kinds[r.lang, r.size].add(r.shard)
        homes[r.lang, r.text].add(r.shard)
    assert max(sizes.values()) <= 1.05 * min(sizes.values())
    assert sum(len(found) > 1 for found in kinds.values()) <= 7        # at most one for each cut
    assert all(len(found) == 1 for found in homes.values())


def test_the_whole_corpus_pipeline(spark, docs, tmp_path):
    columns = docs.select("doc_id", "text", "lang", "source", F.length("text").alias("n_chars"))
    columns.write.parquet(f"{tmp_path}/full/documents.parquet")
    columns.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    for folder in ("full", "none"):
        labels.write.parquet(f"{tmp_path}/{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert packed.count() > 20 and packed.where("offset + length > 4096").isEmpty()
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_empty_tables(no_docs):
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert repeated_passages.cut_repeated_passages(no_docs).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0
    assert packing.pack_documents(no_docs, tokenizer()).count() == 0
    assert sharding.assign_shards(no_docs).count() == 0
    assert licenses.find_licenses(no_docs).count() == 0


def test_pipeline_hands_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["bytes"])

    docs = spark.range(200, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"))
    try:
        for _, stage in [s for s in corpus_pipeline.STAGES if s[0] in ("personal data", "packing")]:
            spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
            stage(spark, docs, "")
            found = [r[0] for r in docs.mapInArrow(sizes, "bytes long").collect()]
            assert sum(found) > 20_000_000 and max(found) < 6_000_000
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


def test_word_cache_stays_small_and_right_with_many_different_words():
    cache = WordTokens(packing.read_tokenizer())
    for start in range(0, 1_200_000, 100_000):
        texts = pa.array([" ".join(f"w{i * 7919}x" for i in range(start, start + 100_000))])
        for words in read_words(texts):
            ids, _ = cache.encode(words)
    assert sum(x.nbytes for x in (cache.keys, cache.at, cache.sizes, cache.pool)) < 40_000_000
    assert ids.tolist() == cache.tokenizer.encode(texts[0].as_py(), add_special_tokens=False).ids
