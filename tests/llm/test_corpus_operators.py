"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import decontamination, exact, language, lines, mixing, near, quality, secrets, substrings, toxicity
from kestrel.llm.labelled import labelled_sample

SCHEMA = "doc_id long, text string, lang string, source string, size int, key string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: null and empty texts, copies, near copies, shared lines, one long text, clashing extra columns."""
    rng = random.Random(3)
    passage, texts = words(rng, 30), [None, "", " \t\n", "one", "ONE", "é è", "a\n\nb"]
    texts += [words(rng, rng.randrange(3, 120)) for _ in range(30)]
    texts += [words(rng, 20) + "\n Shared LINE \n" + words(rng, 5) for _ in range(11)]
    texts += [words(rng, 9) + " " + passage + " " + words(rng, 9) for _ in range(6)]
    base = words(rng, 100).split()
    for i in range(6):
        texts.append(" ".join(base[: 10 * i] + ["edit"] + base[10 * i + 1 :]))
    texts += [texts[10]] * 4 + [words(rng, 20_000, 9_000)]
    return [(i * 7 % 101, t, None if i % 9 == 0 else "en", None if i % 8 == 0 else f"s{i % 3}", i, "k") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_match_brute_force(docs, rows, empty):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(low)
    counts = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")})
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_common_lines(docs).collect()}
    for doc_id, text, *_ in rows:
        whole = (text or "").split("\n")
        kept = [x for x in whole if not key(x) or counts[key(x)] < 10]
        assert got[doc_id] == ("\n".join(kept), len(whole), len(whole) - len(kept))
    assert sum(n for _, _, n in got.values()) == 11
    assert lines.drop_common_lines(empty).count() == 0


def test_exact_copies_match_brute_force(docs, rows, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact.find_exact_copies(docs).collect()} == want
    assert exact.find_exact_copies(empty).count() == 0


def test_repeated_passages_match_brute_force(docs, rows, empty):
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substrings.drop_repeated_passages(docs).collect()}
    seen = set()
    for doc_id, text, *_ in sorted(rows):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(tokens) - 19):
            window = tuple(tokens[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(t for i, t in enumerate(tokens) if i not in gone)
        assert got[doc_id] == (kept, len(tokens), len(gone))
    assert sum(n for _, _, n in got.values()) > 200
    assert substrings.drop_repeated_passages(empty).count() == 0


def test_crowded_buckets_are_split_without_losing_repeats(spark, docs, monkeypatch):
    whole = sorted(map(tuple, substrings.drop_repeated_passages(docs).collect()))
    monkeypatch.setattr(substrings, "BUCKET_WINDOWS", 40)
    assert sorted(map(tuple, substrings.drop_repeated_passages(docs).collect())) == whole
    # A passage that all hold, each with words of its own around it.
    rng = random.Random(11)
    passage = words(rng, 30)
    texts = [(i, f"{words(rng, 19, 10**9)} {passage} {words(rng, 19, 10**9)}") for i in range(300)]
    held = spark.createDataFrame(texts, "doc_id long, text string")
    dealt = substrings.window_runs(held, 20, 1).where("not seen").groupBy("bucket").agg(F.sum(F.octet_length("hashes") / 8).alias("windows"))
    sizes = [r.windows for r in dealt.collect()]
    assert max(sizes) < 5 * 40 and sum(sizes) > 10_000


def test_near_copies_match_brute_force(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    want = {(i, len(sets[i]), g, i == g) for i, g in group.items()}
    assert {tuple(r) for r in near.find_near_copies(docs).collect()} == want
    assert len(set(group.values())) < len(group) - 8
    assert near.find_near_copies(empty).count() == 0


def test_near_copies_with_few_equal_minwise_tokens_are_found(spark):
    # Each pair has six of eight shingles in common. The first differs in its first
    # eight minwise tokens, the second agrees on 31 of 64.
    texts = [" ".join([*(f"{pair}.{i}" for i in range(10)), last]) for pair in (1743, 301136) for last in "xy"]
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near.find_near_copies(held).collect()} == {0: 0, 1: 0, 2: 2, 3: 2}


def test_shingles_of_one_group_are_not_searched_for_partners(spark):
    # Sets 1 and 2 are one group, which has one shingle in common with set 3.
    sets = spark.createDataFrame([(1, 8, [*range(8)]), (2, 8, [*range(7), 9]), (3, 4, [6, 20, 21, 22]), (4, 4, [30, 31, 32, 33])], "id long, n long, shingles array<long>")
    members = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 4)], "id long, component long")
    assert near._rare_shingles(members, sets, 75).count() == 0
    assert {r.shingle for r in near._rare_shingles(members, sets, 10).collect()} == {6}


def test_crowded_nodes_lose_no_link(docs):
    found = near.find_near_copies(docs, node_pairs=0, max_depth=0)
    assert set(found.collect()) == set(near.find_near_copies(docs).collect())


def test_full_sets_keep_shingles_apart(spark):
    held = spark.createDataFrame([(1, " ".join(map(str, range(300_000))))], "doc_id long, text string")
    assert near.full_sets(held, 1).select(F.size(F.array_distinct("shingles"))).first()[0] == 300_000


def test_reordered_benchmark_items_are_found(spark, docs, empty):
    rng = random.Random(8)
    item = words(rng, 40, 10_000).split()
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    turned = " ".join(["x", *item[20:], "y", *item[:20]]).upper()
    held = spark.createDataFrame([(900, turned), (901, " ".join(item[:10])), (902, "Two, words!"), (903, None)], "doc_id long, text string")
    leaks = {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in decontamination.find_leaks(held, items).collect()}
    assert leaks == {(900, 1, 1.0, 2), (902, 4, 1.0, 1)}
    assert decontamination.find_leaks(docs, items).count() == 0
    assert decontamination.find_leaks(empty, items).count() == 0
    assert decontamination.find_leaks(held, items.limit(0)).count() == 0


def test_mix_meets_targets(docs, empty):
    first = mixing.words_taken(*mixing.mix_sources(docs, block_words=8)).collect()
    again = mixing.words_taken(*mixing.mix_sources(docs.repartition(5), block_words=8)).collect()
    assert sorted((r.doc_id, r.taken) for r in first) == sorted((r.doc_id, r.taken) for r in again)
    taken, target = Counter(), {}
    for r in first:
        assert r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= max(40, 0.05 * target[s]) for s in target)
    assert [f.count() for f in mixing.mix_sources(empty)] == [0, 0]


def test_mix_holds_its_texts(docs, rows, empty):
    texts, blocks = {r[0]: r[1] for r in rows}, defaultdict(list)
    for r in mixing.mix_texts(docs, block_words=8).collect():
        text = texts[r.doc_id]
        starts = [*(m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)), len(text)]
        starts[0] = 0
        assert r.text == text[starts[r.first_word] : starts[r.first_word + r.n_words]]
        blocks[r.slot].append((r.position, r.n_words))
    for pieces in blocks.values():
        pieces.sort()
        assert [p for p, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    # Only the last block of each of the four sources can be short.
    assert sum(sum(n for _, n in pieces) != 8 for pieces in blocks.values()) <= 4
    assert mixing.mix_texts(empty).count() == 0


def test_secrets_are_found_where_they_stand(spark, empty):
    # Made-up credentials.
    texts = ["é API_key = 'abcd1234EFGH'", "token: short", "AKIA" + "Z9" * 8, "x" + "0a" * 16 + "g", None, ""]
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(held).collect()}
    assert found == {0: [("assign", 2, 25)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 1, 33)], 4: [], 5: []}
    assert secrets.find_secrets(empty).count() == 0


def test_languages_of_unseen_texts(spark, empty):
    rng = random.Random(5)
    parts = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "öl"]}
    made = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    held = spark.createDataFrame([*made, (98, None, "aa"), (99, "12 !", None)], "doc_id long, text string, lang string")
    profiles = language.learn_languages(held.where("doc_id < 20"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(held, profiles).collect()}
    assert all(got[i][0] == k and 0 < got[i][1] <= 1 for i, _, k in made)
    assert got[98] == got[99] == ("und", 0.0)
    assert language.identify_languages(held, language.learn_languages(empty)).where("lang_pred != 'und'").count() == 0


def test_only_letters_of_any_script_make_a_language(spark):
    texts = ["🙂🙂", "。、", "12 × 3 ÷ 4", "ⴰⵣⵓⵍ", "ⴰ", "ж 7", None, ""]
    held = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    profiles = language.learn_languages(held)
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(held, profiles).collect()}
    assert got == {i: "aa" if i in (3, 4, 5) else "und" for i in range(8)}


def test_benchmark_is_searched_for_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    texts = [" ".join(f"{i}x{j}" for j in range(12)) for i in range(9)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(held, items).collect()) == [(i, i) for i in range(9)]


def test_classifiers_on_unseen_labels(spark, empty):
    rng = random.Random(6)
    made = []
    for i in range(400):
        text, bad, toxic = words(rng, 80).split(), i % 4 == 0, i % 5 == 0
        if bad:
            text = [w + "###" for w in text]
        if toxic:  # A made-up insult.
            text[rng.randrange(80)] = "grumblefoot"
        made.append((i, " ".join(text), int(not bad), int(toxic)))
    table = spark.createDataFrame([*made, (900, None, None, None), (901, "", None, None)], "doc_id long, text string, quality int, toxic int")
    labels = table.select("doc_id", "quality", "toxic").where("doc_id < 300")
    good = {r.doc_id: r.score for r in quality.score_quality(table, quality.fit_quality(table, labels)).collect()}
    rude = {r.doc_id: r for r in toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels)).collect()}
    assert sum((good[i] >= 0.7) == q for i, _, q, _ in made[300:]) >= 98
    assert sum((rude[i].score >= 0.3) == t for i, _, _, t in made[300:]) >= 98
    spans = {made[i][1][s.start : s.stop] for i in range(400) for s in rude[i].spans}
    assert spans == {"grumblefoot"}
    assert all(0 <= good[i] <= 1 and 0 <= rude[i].score <= 1 for i in (900, 901))
    none = quality.fit_quality(table, labels.limit(0))
    assert quality.score_quality(table, none).where(F.abs(F.col("score") - 0.5) > 1e-6).count() == 0
    assert quality.score_quality(empty, none).count() == 0


def test_tags_do_not_depend_on_where_chains_end(monkeypatch):
    rng = np.random.default_rng(3)
    texts = pa.array([None, "", "one", *(" ".join(f"w{x}" for x in rng.integers(0, 50, n)) for n in (47, 48, 49, 64, 65, 700))])
    tokens = toxicity.Tokens.of(texts)
    weights = rng.normal(0, 1, 2 * toxicity.SLOTS).astype(np.float32)
    model = toxicity.ToxicityModel(weights, -1.0, np.array([[0.5, -1.0], [-0.5, 1.0]]), np.zeros(3))
    tags = model.tag(tokens)
    monkeypatch.setattr(toxicity, "CHAIN", 1024)
    assert len(tags) == tokens.first[-1] and np.abs(tags - model.tag(tokens)).max() < 0.01


def test_models_learn_from_a_sample_of_bounded_size(spark):
    held = spark.createDataFrame([(1, "x" * 100), (2, "é" * 51), (3, None), (4, "y"), (5, "z")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(5)], "doc_id long, toxic int")
    assert {r.doc_id for r in labelled_sample(held, labels, "toxic", 10, 100).collect()} == {1, 3, 4}
    assert labelled_sample(held, labels, "toxic", 1, 100).count() <= 1
