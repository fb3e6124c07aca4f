import random

import numpy as np

from relayscore.llm.periodic_runs import find_runs, lyndon_lengths, runs_of


def _runs(symbols, least):
    """All runs by comparing every word with the one a period behind it, for every period."""
    found, n = {}, len(symbols)
    for period in range(1, n // 3 + 1):
        start = 0
        for i in range(period, n + 1):
            if i == n or symbols[i] != symbols[i - period]:
                if i - start >= max(least, 3 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _texts():
    """Made-up symbol sequences: random, periodic, nested and with slips."""
    rng = random.Random(5)
    for n in range(400):
        kinds = rng.choice([1, 2, 3, 20])
        text = []
        while len(text) < rng.choice([0, 5, 24, 60, 200]):
            root = [rng.randrange(kinds) for _ in range(rng.randint(1, 12))]
            text += root * rng.randint(1, 9) + root[: rng.randrange(len(root) + 1)]
        yield text
    a, b = [0], [0, 1]
    for _ in range(9):
        a, b = b, b + a
    yield b


def test_lyndon_words_equal_their_definition():
    for text in _texts():
        text = text[:60]
        for falling in (False, True):
            order = [-s for s in text] if falling else text
            want = [max(m for m in range(1, len(text) - i + 1) if all(order[i : i + m] < order[i + k : i + m] for k in range(1, m))) for i in range(len(text))]
            assert lyndon_lengths(text, falling) == want


def test_runs_equal_brute_force():
    n_found = 0
    for text in _texts():
        for least in (24, 9):
            want = _runs(text, least)
            assert runs_of(np.array(text, dtype=np.int64), least) == want
            n_found += len(want)
    assert n_found > 300


def test_odd_rows(spark, docs, no_docs):
    line = "round and round it goes "
    rows = [(1, "first " + line * 6 + "last", "a"), (1, None, "b"), (None, "", "c"), (2, "x " * 40_000, "d"), (2, "x " * 40_000, "d")]
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]]) for r in got] == [
        (1, 32, [(1, 30, 5)]), (1, 0, []), (None, 0, []), *[(2, 40_000, [(0, 40_000, 1)])] * 2,
    ]
    assert [r["collapsed"] for r in got] == ["first " + line + "last", "", "", "x", "x"]
    assert find_runs(no_docs).count() == 0 and find_runs(docs).count() == docs.count()
