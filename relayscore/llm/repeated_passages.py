"""Find passages that repeat across documents with a sparse suffix array.

Only suffixes that start at a minimiser are kept: of every 16 neighbouring
eight-word blocks the one with the smallest hash. The choice depends on content
alone, so two copies of a passage keep the same suffixes, and one of them has at
least 35 of any 50 repeated words behind it. Suffixes are sorted by the hash of
these 35 words, which brings equal ones together, and compared with their
neighbours. Around the suffixes that have an equal neighbour, matches are
extended left and right: each run of 50 words that begins before such a suffix
looks for its earliest copy, and runs that continue each other form one passage.

The sort key ends with the place of the suffix, so a passage that a third of all
documents share is spread over many tasks. A suffix at the edge of a task, whose
neighbour may lie in the next one, is extended in any case.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayscore.llm.frames import WORD, Rows, change_text, map_rows, tasks, window_hashes, word_hashes, written
from relayscore.session import scratch

LEAST_WORDS = 50
BLOCK_WORDS, SPREAD = 8, 16
ASCII_SPACE = re.compile(r"[\x20\x09-\x0D]*")


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """For each window of ``SPREAD`` block positions, the position of its smallest block."""
    blocks = window_hashes(hashes, BLOCK_WORDS)
    if len(blocks) < SPREAD:
        return np.zeros(0, dtype=np.int64)
    return np.lib.stride_tricks.sliding_window_view(blocks, SPREAD).argmin(axis=1) + np.arange(len(blocks) - SPREAD + 1)


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "replace").split())


def _suffixes(least_words: int):
    """Rows (key, doc_id, start) of the kept suffixes."""
    size = least_words - SPREAD + 1

    def run(batches: Rows) -> Rows:
        for batch in batches:
            rows = []
            for doc_id, text in batch:
                hashes = _words(text)
                if len(hashes) < least_words:
                    continue
                keys = window_hashes(hashes, size).view(np.int64)
                kept = np.unique(minimisers(hashes))
                kept = kept[kept < len(keys)]
                rows.extend(zip(keys[kept].tolist(), [doc_id] * len(kept), kept.tolist()))
            yield rows

    return run


def _with_equal_neighbour(batches: Rows) -> Rows:
    """Of sorted (key, doc_id, start), those whose key the row before or behind shares, and the outermost."""
    before, last = None, None  # the key before the last row, and the last row
    for batch in batches:
        rows = []
        for row in batch:
            if last is not None and (before is None or last[0] == before or last[0] == row[0]):
                rows.append(last[1:])
            before, last = (None if last is None else last[0]), row
        yield rows
    if last is not None:
        yield [last[1:]]


def _runs(least_words: int):
    """From (doc_id, text, starts of repeated suffixes), the runs of words to look up: (key, doc_id, start)."""

    def run(batches: Rows) -> Rows:
        for batch in batches:
            rows = []
            for doc_id, text, suffixes in batch:
                hashes = _words(text)
                keys = window_hashes(hashes, least_words).view(np.int64)
                starts = np.nonzero(np.isin(minimisers(hashes)[: len(keys)], suffixes))[0]
                rows.extend(zip(keys[starts].tolist(), [doc_id] * len(starts), starts.tolist()))
            yield rows

    return run


def _joined(least_words: int):
    """Runs of one document that continue each other, as (doc_id, start, words, first_doc_id, first_start)."""

    def run(batches: Rows) -> Rows:
        for batch in batches:
            rows = []
            for doc_id, copies in batch:
                open_run = None
                for copy in sorted((c["start"], c["first_doc_id"], c["first_start"]) for c in copies):
                    start, first, first_start = copy
                    if open_run and (start, first, first_start) == (open_run[0] + open_run[3], open_run[1], open_run[2] + open_run[3]):
                        open_run[3] += 1
                        continue
                    if open_run:
                        rows.append((doc_id, open_run[0], open_run[3] + least_words - 1, open_run[1], open_run[2]))
                    open_run = [start, first, first_start, 1]
                rows.append((doc_id, open_run[0], open_run[3] + least_words - 1, open_run[1], open_run[2]))
            yield rows

    return run


def find_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per later copy of a passage of ``least_words`` words or more.

    ``start_word`` and ``n_words`` give the place in ``doc_id``; ``first_doc_id``
    and ``first_start_word`` the earliest copy, by doc_id and then by place, which
    itself has no row. Repeats within one document don't count. Words are separated
    by ASCII white space and compared as they are. Passages of one document with
    different earliest copies may overlap. Null, empty and shorter texts have no
    passages, and rows without a doc_id take no part. Rows that repeat a doc_id
    count as one text where they are equal. Other columns of ``docs`` aren't read.
    """
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    with scratch(docs.sparkSession, "passages") as keep:
        return written(_later_copies(texts, least_words, keep), "repeated-passages")


def _later_copies(texts: DataFrame, least_words: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    n_tasks = tasks(texts.sparkSession)
    suffixes = keep(map_rows(texts, _suffixes(least_words), "key long, doc_id long, start int"))
    in_order = suffixes.repartitionByRange(n_tasks, "key", "doc_id", "start").sortWithinPartitions("key", "doc_id", "start")
    repeated = map_rows(in_order, _with_equal_neighbour, "doc_id long, start int")
    by_doc = repeated.groupBy("doc_id").agg(F.collect_set("start").alias("suffixes"))
    candidates = texts.join(by_doc, "doc_id").select("doc_id", "text", "suffixes")
    runs = keep(map_rows(candidates, _runs(least_words), "key long, doc_id long, start int"))
    # Written, so that the join below can split a run that very many documents have.
    first = keep(runs.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    copies = runs.join(first, "key").where("doc_id != first.doc_id").select(
        "doc_id", F.struct("start", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")).alias("copy")
    )
    return map_rows(
        copies.groupBy("doc_id").agg(F.collect_set("copy").alias("copies")),
        _joined(least_words),
        "doc_id long, start_word int, n_words int, first_doc_id long, first_start_word int",
    )


def _without(text: str | None, passages: list[dict] | None) -> str | None:
    if not text or not passages:
        return text
    places = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for start, n in sorted((p["start_word"], p["n_words"]) for p in passages):
        a, b = places[start][0], places[start + n - 1][1]
        parts.append(text[at:a] if a > at else "")
        at = max(at, ASCII_SPACE.match(text, b).end())
    return "".join(parts) + text[at:]


def remove_repeated_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the later copies in ``passages``; the earliest copy of each stays.

    Documents stay even when all of their text is a copy, then with an empty
    text. Rows that share a doc_id but not their text can't be told apart by
    ``passages`` and stay whole. Columns keep their names, types and order.
    """
    text = F.xxhash64("text")
    several = docs.groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low != high")
    by_doc = passages.join(several, "doc_id", "left_anti").groupBy(F.col("doc_id").alias("__doc_id")).agg(F.collect_list(F.struct("start_word", "n_words")).alias("__passages"))
    joined = docs.join(by_doc, F.col("doc_id") == F.col("__doc_id"), "left").drop("__doc_id")
    return change_text(joined, _without, "__passages")
