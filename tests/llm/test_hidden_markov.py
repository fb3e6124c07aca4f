import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from relayscore.llm import hidden_markov as hmm


@pytest.fixture()
def model():
    rng = np.random.default_rng(3)
    share = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    return hmm.Model(share(1, 3)[0], share(3, 3), share(3, 4).T.copy())


def _by_paths(model, text):
    """Likelihood and expected counts from every path of states."""
    total, counts = 0.0, [np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))]
    for path in product(range(3), repeat=len(text)):
        p = model.start[path[0]] * math.prod(model.emit[c, s] for c, s in zip(text, path))
        p *= math.prod(model.move[a, b] for a, b in zip(path, path[1:]))
        total += p
        counts[0][path[0]] += p
        for a, b in zip(path, path[1:]):
            counts[1][a, b] += p
        for c, s in zip(text, path):
            counts[2][c, s] += p
    return total, [c / total for c in counts]


@pytest.mark.parametrize("chunk", [2, 3, 100])
def test_recursions_equal_the_sum_over_all_paths(model, monkeypatch, chunk):
    monkeypatch.setattr(hmm, "CHUNK", chunk)
    monkeypatch.setattr(hmm, "SIDE_BY_SIDE", 8)
    texts = [np.array(t, dtype=np.uint16) for t in ([0], [1, 2, 3, 1, 0, 2, 3, 0], [3, 3, 0], [2, 1, 2, 0], [1, 1, 1, 1, 1, 2])]
    want = [_by_paths(model, t) for t in texts]
    chunks, owners, before, _ = hmm.chunked(model, texts)
    assert np.allclose(np.bincount(owners, weights=hmm.forward(model, chunks, before)[0]), [math.log(p) for p, _ in want])
    for got, parts in zip(hmm.expected_counts(model, texts), zip(*(c for _, c in want))):
        assert np.allclose(got, sum(parts))


def test_scores_of_held_out_texts(docs, corpus, no_docs):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    got = {r["doc_id"]: r for r in hmm.score_texts(docs.withColumn("score", F.lit("x")), held_out).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t, _ in corpus}
    training = [i for i in tokens if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = Counter(t for i in training for t in tokens[i])
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        row = got[i]
        assert row["held_out"] == (i not in training) and row["train_tokens"] == n
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert row["score"] < 0
    new = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in new) > 0.97 * sum(r["base_score"] for r in new)
    assert hmm.score_texts(no_docs, held_out).count() == 0


def test_probabilities_of_short_texts_add_up_to_less_than_one(spark):
    """Every word that the training texts have, and one unknown word per class, alone and in pairs."""
    words = ["a", "b", "c", "dd"]
    rows = [(1, "a b a b a c"), (2, "c dd c"), (3, "b")] * 300
    rows += [(10, ""), *((11, w) for w in words), *((12, f"{v} {w}") for v in words for w in words), (13, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = hmm.score_texts(docs, F.col("doc_id") >= 10).where("doc_id between 10 and 12").collect()
    assert len(got) == 21 and 0.05 < sum(10 ** r["score"] for r in got) < 1
    nothing = hmm.score_texts(docs, F.lit(True)).collect()
    assert all(r["n_known"] == 0 and r["train_tokens"] == 0 and r["base_score"] == 0 and r["score"] < 0 for r in nothing)
