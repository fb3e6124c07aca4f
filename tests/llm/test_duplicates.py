"""Near-duplicates and repeated passages against brute force over all pairs."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from relayscore.llm.frames import map_rows
from relayscore.llm.near_duplicates import _across, _meetings, near_duplicate_groups
from relayscore.llm.repeated_passages import find_repeated_passages, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(corpus):
    sets = {i: _shingles(t) for i, t, _ in corpus}
    group = {i: i for i in sets}
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_brute_force(docs, corpus):
    got = {r["doc_id"]: tuple(r)[1:4] for r in near_duplicate_groups(docs).collect()}
    assert got == _groups(corpus)
    assert got[309][1] == 3 and got[304][1] == 303 and got[300] == (0, 300, True)


def test_small_blocks_and_few_visitors_lose_no_link(spark):
    """Made-up texts in one bucket each: a common stem, and ends that link some of them."""
    rng = random.Random(4)
    stems = [[f"s{k}w{i}" for i in range(90)] for k in range(3)]
    rows = [(i, " ".join(stems[i % 3] + [f"e{rng.randrange(6)}x{j}" for j in range(rng.randrange(12, 45))]), None) for i in range(150)]
    texts = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    got = near_duplicate_groups(texts, block_shingles=300, visitors=2).collect()
    assert {r["doc_id"]: tuple(r)[1:4] for r in got} == _groups(rows)


def test_blocks_find_every_link_between_components(spark):
    """All texts share one bucket and start as components of their own."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(160)]
    sets = [(i, sorted(rng.sample(range(160), rng.randrange(100, 160)))) for i in range(60)]
    table = spark.createDataFrame([(i, [words[w] for w in s]) for i, s in sets], "id long, words array<string>")
    full = table.select("id", F.sort_array(F.transform("words", lambda w: F.xxhash64(w))).alias("shingles"))
    halves = map_rows(full, lambda batches: ([(i, s, np.sort(np.array(s).view("u8") >> np.uint64(32)).astype("<u4").tobytes()) for i, s in b] for b in batches), "id long, shingles array<long>, halves binary")
    labelled = table.select("id", F.lit(7).alias("key"), F.col("id").alias("component"))
    vertices = table.select("id", F.size("words").cast("long").alias("n"))
    met = _meetings(labelled, vertices, halves, 75, 500, 7, lambda df: df)
    got = {tuple(r) for r in map_rows(met, _across(75), "a long, b long").collect()}
    close = [(a, b) for (a, x), (b, y) in combinations(sets, 2) if 4 * len({*x} & {*y}) >= 3 * len({*x} | {*y})]
    assert got == set(close) and len(got) > 20


def test_rows_that_share_an_id_are_documents_of_their_own(spark, prose):
    a, b, c = (prose("en", 60, f"own{i}") for i in range(3))
    rows = [(1, a), (2, f"{a} more"), (2, b), (3, f"{b} more"), (3, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for order in (docs, docs.orderBy("text"), docs.orderBy(F.desc("text"))):
        groups = near_duplicate_groups(order).join(order.select("text", F.xxhash64("text").alias("text_hash")).distinct(), "text_hash")
        got = {(r["doc_id"], r["text"]): r["component_id"] for r in groups.collect()}
        assert got == dict(zip(rows, [1, 1, 2, 2, 3, 3]))
        kept = corpus_pipeline.drop_near_duplicates(spark, order, "")
        assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, c)], key=str)


def test_repeated_rows_and_empty_tables(docs, no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
    twice = near_duplicate_groups(docs.where("doc_id < 5").union(docs.where("doc_id < 5"))).collect()
    assert sorted(r["component_id"] for r in twice) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    assert find_repeated_passages(no_docs).count() == 0


def test_rows_without_or_with_a_repeated_id(spark, prose):
    a, b, c, d = (prose("en", 40, f"row{i}") for i in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (None, c), (None, c), (None, d), (None, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (3, b), (None, c), (None, d), (None, None)], key=str)


def _covered(corpus, least=50):
    owners, words = defaultdict(set), {i: WORD.findall(t or "") for i, t, _ in corpus}
    for i, w in words.items():
        for at in range(len(w) - least + 1):
            owners[tuple(w[at : at + least])].add(i)
    covered = defaultdict(set)
    for i, w in words.items():
        for at in range(len(w) - least + 1):
            if min(owners[tuple(w[at : at + least])]) < i:
                covered[i].update(range(at, at + least))
    return covered, words


def test_passages_equal_brute_force(docs, corpus):
    want, words = _covered(corpus)
    got = defaultdict(set)
    for r in find_repeated_passages(docs).collect():
        here = words[r["doc_id"]][r["start_word"] : r["start_word"] + r["n_words"]]
        assert len(here) >= 50 and here == words[r["first_doc_id"]][r["first_start_word"] :][: r["n_words"]]
        got[r["doc_id"]].update(range(r["start_word"], r["start_word"] + r["n_words"]))
    assert got == want and {101, 105, 211, 309} <= set(got) and 100 not in got


def test_rows_that_share_an_id_but_not_their_text_stay_whole(spark, prose):
    passage = prose("en", 60, "shared by three")
    rows = [(1, passage), (2, f"{passage} and on"), (2, "short"), (3, f"so {passage} on"), (3, f"so {passage} on")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for order in (docs, docs.orderBy("text")):
        cut = remove_repeated_passages(order, find_repeated_passages(order))
        assert sorted(map(tuple, cut.collect())) == sorted([*rows[:3], (3, "so on"), (3, "so on")])


def test_removal_keeps_one_copy_of_each_passage(docs, corpus):
    want, words = _covered(corpus)
    cut = remove_repeated_passages(docs, find_repeated_passages(docs))
    assert cut.schema.names == docs.schema.names
    got = {r["doc_id"]: r["text"] for r in cut.collect()}
    for i, text, _ in corpus:
        assert WORD.findall(got[i] or "") == [w for at, w in enumerate(words[i]) if at not in want[i]]
        assert i in want or got[i] == text
