"""Quality rules on word counts, repeated text and compression ratios.

The base rules count words, symbols, repeated lines and repeated five-word
windows. The compression rules then judge the zstandard ratio (compressed bytes
by plain bytes) of the whole text and of fixed chunks: repetitive text
compresses too well, random text hardly at all. Short texts compress worse than
long ones, so every band of lengths has its own limits.
"""

from __future__ import annotations

from collections import Counter

import zstandard
from pyspark.sql import DataFrame

from relayscore.llm.frames import WORD, Rows, map_rows

# (bytes up to which the band holds, lowest and highest ratio of running text).
BANDS = (
    (128, 0.30, 2.00),
    (512, 0.30, 0.95),
    (2_048, 0.27, 0.85),
    (8_192, 0.24, 0.78),
    (float("inf"), 0.20, 0.74),
)
CHUNK_BYTES = 4_096
SYMBOLS = "#*$%&|<>"
SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, ratio double, n_chunks int, n_odd_chunks int"""


def repeated_words(words: list[str], size: int = 5) -> int:
    """Words that stand in a window of ``size`` words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(size))))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered = end = 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + size - max(end, i)
            end = i + size
    return covered


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def in_band(ratio: float, n_bytes: int, bands=BANDS) -> bool:
    low, high = next((low, high) for most, low, high in bands if n_bytes <= most)
    return low <= ratio <= high


def judge(text: str, compressor: zstandard.ZstdCompressor, bands=BANDS, chunk_bytes: int = CHUNK_BYTES) -> tuple:
    """The columns after ``doc_id`` for one text."""
    words = WORD.findall(text)
    n_repeat = repeated_words(words)
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    data = text.encode("utf-8", "replace")
    ratio = len(compressor.compress(data)) / len(data) if data else 0.0
    chunks = [data[i : i + chunk_bytes] for i in range(0, len(data), chunk_bytes)]
    odd = sum(not in_band(len(compressor.compress(c)) / len(c), len(c), bands) for c in chunks)
    good = bool(data) and in_band(ratio, len(data), bands) and 2 * odd <= len(chunks)
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        duplicate_lines(text),
        n_repeat,
        failed,
        not failed and good,
        ratio,
        len(chunks),
        odd,
    )


def judge_quality(docs: DataFrame, bands=BANDS, chunk_bytes: int = CHUNK_BYTES, level: int = 3) -> DataFrame:
    """One row per document with its counts, its compression ratio and the verdict ``kept``.

    A text passes when its own ratio lies in the band of its length and at most
    half of its ``chunk_bytes`` chunks leave theirs. ``base_failed`` marks texts
    of under ten words or with over a fifth of their words in repeated windows;
    these are never kept. A null or empty text has no words and fails. Repeated
    rows are judged one by one, and other columns of ``docs`` aren't read.
    """

    def run(batches: Rows) -> Rows:
        compressor = zstandard.ZstdCompressor(level=level)
        for batch in batches:
            yield [(i, *judge(text or "", compressor, bands, chunk_bytes)) for i, text in batch]

    return map_rows(docs.select("doc_id", "text"), run, SCHEMA)
