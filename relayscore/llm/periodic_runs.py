"""Find stretches of text in which the same few words repeat over and over.

A run is a stretch of words that repeats with some period and can't be extended in
either direction. Every run consists of copies of a Lyndon word, one that sorts
before all of its own endings, either in the order of the words or in the reverse
order. The longest Lyndon word at each position comes from the first phase of
Baier's suffix sorter: it groups suffixes by just these words, so their lengths are
a by-product of the grouping. Where two equal ones stand side by side, the match is
extended to both sides, which gives the run.

A run's words all lie in blocks of a few words that occur again nearby. Only the
parts of a text that consist of such blocks are sorted, and no run lies outside.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from relayscore.llm.frames import WORD, Rows, map_rows, mixed, window_hashes

LEAST_WORDS, LEAST_REPEATS = 24, 3


def lyndon_lengths(symbols: list[int], falling: bool = False) -> list[int]:
    """The length of the longest Lyndon word at each position.

    Suffixes begin in one group per symbol. From the highest group down, each
    suffix of a group finds the closest lower one to its left. That one's Lyndon
    word goes on through this group's words, as many as found it, so it moves to a
    new group right above its old one. ``falling`` reverses the order of symbols.
    """
    n = len(symbols)
    by_symbol: dict[int, list[int]] = {}
    for i, s in enumerate(symbols):
        by_symbol.setdefault(s, []).append(i)
    groups = [by_symbol[s] for s in sorted(by_symbol, reverse=falling)]
    of = [0] * n
    for g, members in enumerate(groups):
        for i in members:
            of[i] = g
    lengths = [1] * len(groups)
    lower, upper = list(range(-1, len(groups) - 1)), [*range(1, len(groups)), -1]
    # Suffixes whose group hasn't had its turn, linked from left to right; the last place stands for both ends.
    left, right = [*range(-1, n - 1), n - 1], [*range(1, n + 1), 0]
    found = [0] * n
    g = len(groups) - 1
    while g >= 0:
        length = lengths[g]
        moves: dict[tuple[int, int], list[int]] = {}
        before, times = -1, 0
        for i in groups[g]:
            if of[i] != g:
                continue
            found[i] = length
            a, b = left[i], right[i]
            left[b] = a
            right[a] = b
            if a != before:
                if before >= 0:
                    moves.setdefault((times, of[before]), []).append(before)
                before, times = a, 0
            times += 1
        if before >= 0:
            moves.setdefault((times, of[before]), []).append(before)
        for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            new, above = len(groups), upper[old]
            groups.append(moves[times, old])
            for i in groups[new]:
                of[i] = new
            lengths.append(lengths[old] + times * length)
            lower.append(old)
            upper.append(above)
            upper[old] = new
            if above >= 0:
                lower[above] = new
        g = lower[g]
    return found


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries of two arrays agree before the first that differs."""
    at, size = 0, 64
    while at < len(a):
        differ = np.flatnonzero(a[at : at + size] != b[at : at + size])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, 2 * size
    return len(a)


def _repeated_parts(symbols: np.ndarray, least_words: int) -> list[tuple[int, int]]:
    """The parts of a text whose blocks of a third of ``least_words`` all occur again in it."""
    size = least_words // LEAST_REPEATS
    if len(symbols) < least_words:
        return []
    blocks = window_hashes(mixed(symbols.astype(np.uint64) + np.uint64(1)), size)
    order = blocks.argsort()
    equal = blocks[order[1:]] == blocks[order[:-1]]
    again = np.zeros(len(blocks) + 2, dtype=np.int8)
    again[order[1:][equal] + 1] = again[order[:-1][equal] + 1] = 1
    edges = np.flatnonzero(np.diff(again)).reshape(-1, 2)
    return [(a, b + size - 1) for a, b in edges.tolist() if b - a + size - 1 >= least_words]


def runs_of(symbols: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of at least ``least_words`` symbols and three periods, in order."""
    found = set()
    for a, b in _repeated_parts(symbols, least_words):
        part = symbols[a:b].tolist()
        for falling in (False, True):
            periods = np.array(lyndon_lengths(part, falling))
            at = np.flatnonzero(np.arange(len(part)) + 2 * periods <= len(part))
            at = at[periods[at + periods[at]] == periods[at]]
            at = at[symbols[a + at] == symbols[a + at + periods[at]]]
            last, end = 0, 0
            for period, i in sorted(zip(periods[at].tolist(), (a + at).tolist())):
                if period == last and i + period < end:
                    continue
                start = i - _agreeing(symbols[:i][::-1], symbols[period : i + period][::-1])
                last, end = period, i + period + _agreeing(symbols[i:-period], symbols[i + period :])
                if end - start >= max(least_words, LEAST_REPEATS * period):
                    found.add((start, end - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _searched(least_words: int):
    def run(batches: Rows) -> Rows:
        for batch in batches:
            rows = []
            for doc_id, text in batch:
                words = WORD.findall(text or "")
                numbers: dict[str, int] = {}
                runs = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64), least_words)
                kept, at = [], 0
                for a, b in sorted((start + period, start + length) for start, length, period in runs):
                    kept += words[at:a]
                    at = max(at, b)
                rows.append((doc_id, len(words), runs, " ".join(kept + words[at:])))
            yield rows

    return run


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, runs and collapsed.

    ``runs`` lists (start, length, period), counted in words, of all runs of at least
    ``least_words`` words and three periods, by start and period; ``period`` is the
    smallest one. ``collapsed`` is the text with only the first period of each run:
    a word goes if any run has it behind its first period. The words that are left
    are joined by blanks. Words are separated by ASCII white space and compared as
    they are. Null and empty texts have no words. Rows that repeat a doc_id are read
    one by one; other columns of ``docs`` aren't read.
    """
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_rows(docs.select("doc_id", "text"), _searched(least_words), schema)
