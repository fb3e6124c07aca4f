"""Identify languages with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over
hashed letter n-grams predicts on which side of the bit a text lies. Decoding
picks the codeword with the smallest loss over all bits, each bit weighted by
how well its classifier did on the training texts; close calls are flagged.

The classifiers are log-odds of n-gram frequencies, so training is one count per
language over a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayscore.llm.frames import Rows, map_rows, slices

# Expected number of texts per language to learn from; the rest of the labelled
# texts would no longer change the n-gram frequencies noticeably.
SAMPLE_PER_LANGUAGE = 3_000
BUCKETS = 1 << 14
UNDETERMINED = "und"
# Scores below this are close calls between two languages.
AMBIGUOUS_BELOW = 0.6


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 per language, any two rows far apart.

    Up to six languages get every split into two sides once, more get the rows
    of a Hadamard matrix.
    """
    if n <= 6:
        splits = [s for s in product((1, -1), repeat=n) if s[0] == 1 and -1 in s]
        return np.array(splits or [(1,) * n], dtype=np.float64).T
    matrix = np.ones((1, 1))
    while len(matrix) < n:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:n, 1:]


def ngram_counts(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Counts of the hashed runs of two and three characters, in lower case."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA6B)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + c[2:]
    hashed = np.concatenate([pairs * np.uint32(0x297A2D39), triples * np.uint32(0x297A2D39)])
    return np.bincount(hashed >> np.uint32(18), minlength=buckets)


@dataclass
class LanguageModel:
    """Codewords, one column of n-gram weights per bit, and the weight of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its share (0 to 1) of the decoded likelihood."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        counts = ngram_counts(text)
        margins = counts @ self.weights / max(1.0, np.sqrt(counts.sum()))
        losses = np.logaddexp(0, -self.codes * margins) @ self.bit_weights
        shares = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        return self.languages[best], float(shares[best] / shares.sum())


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows of ``labelled`` (doc_id, text, lang) that have text and lang.

    About ``sample_per_language`` texts of each language are used, chosen by a
    hash of doc_id, so a rerun learns the same. Without labelled rows the model
    knows no language and answers ``und`` for every text.
    """
    labelled = labelled.select("doc_id", "lang", "text").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((BUCKETS, 1)), np.ones(1))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, sample_per_language / sizes[k]))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches: Rows) -> Rows:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in batch:
                totals[lang] = totals.get(lang, 0) + ngram_counts(text)
        yield [(lang, int(b), int(c[b])) for lang, c in totals.items() for b in c.nonzero()[0]]

    # The sample is small: few tasks count it, and each sends a row per language and bucket at most.
    sample = labelled.where(drawn).select("lang", "text").repartition(16)
    rows = map_rows(sample, count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n")).collect()
    counts = np.full((len(languages), BUCKETS), 0.5)
    for lang, bucket, n in rows:
        counts[languages.index(lang), bucket] += n
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [
        [frequencies[codes[:, b] == side].mean(axis=0) if (codes[:, b] == side).any() else 1.0 for side in (1, -1)]
        for b in range(codes.shape[1])
    ]
    weights = np.stack([np.log(one) - np.log(other) for one, other in sides], axis=1)
    # How clearly a bit separates the languages: their mean log-odds on the right side of it.
    clear = np.maximum((codes * (frequencies @ weights)).min(axis=0), 1e-3)
    return LanguageModel(languages, codes, weights, clear / clear.sum())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score and ambiguous.

    The whole text counts. Null texts and texts without a letter are ``und`` with
    score 0. ``ambiguous`` marks scores below ``AMBIGUOUS_BELOW``. The model
    travels with the tasks; its size depends on the number of languages alone.
    Repeated rows are judged one by one, and other columns aren't read.
    """

    def run(batches: Rows) -> Rows:
        for batch in batches:
            found = [(i, *model.predict(text)) for i, text in batch]
            yield [(i, lang, score, score < AMBIGUOUS_BELOW) for i, lang, score in found]

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return map_rows(docs.select("doc_id", "text"), run, schema)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with a null lang filled in.

    Null texts and texts without a letter go. Nothing is shuffled, and the other
    columns pass through as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.predict(text)[0] for text in batch["text"].to_pylist()]
            lang = pa.array([known or new for known, new in zip(batch["lang"].to_pylist(), found)], type=batch["lang"].type)
            columns = [lang if name == "lang" else batch[name] for name in batch.schema.names]
            whole = pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
            yield whole.filter(pa.array([f != UNDETERMINED for f in found]))

    return docs.mapInArrow(run, docs.schema)
