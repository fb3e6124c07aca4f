"""Pack tokenised documents into training sequences of several context sizes.

Documents are routed by length to a tier of context sizes. Whole windows are cut
off long documents first. Every tier then packs what is left of its documents,
longest tier first, and the gaps of its windows are filled with the documents of
shorter tiers that fit best; only the last gap of a window is closed by cutting a
document. So windows are full, and few documents are cut.

Each task packs the documents of its own input split, which needs no shuffle and
no common state: a rerun of a lost task gives the same sequences. Its last
documents fill windows of ever smaller tiers; what is left in the end gets a padded
window of its own. Training steps are balanced afterwards: the sequences of one
context size are counted through over all tasks, so every step holds the same number
of tokens, except for the last of each size.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayscore.llm.frames import Rows, map_rows, written

TIERS = (256, 512, 1024, 2048)
END_OF_DOCUMENT = 1
# Tokens that wait in a task for partners of fitting length (4 bytes each).
POOL_TOKENS = 1 << 20
# Tokens of one training step: its sequences share one context size.
STEP_TOKENS = 1 << 16
# ``turn`` counts a task's sequences of one context size.
SCHEMA = """doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,
    context int, task int, turn long"""

# White space and the word behind it: no token of a byte-level vocabulary spans two of them.
SPAN = re.compile(r"\s*\S+|\s+")
# Characters that only Python counts as white space.
SEPARATORS = re.compile("[\x1c-\x1f]")


# How a byte-level vocabulary splits text before it merges bytes.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_vocabulary(tokenizer: str) -> dict[bytes, int]:
    """Byte strings and their ids from a tokenizers JSON file, where each byte is written as a visible character.

    Bytes that are visible characters of Latin-1 stand for themselves, the others
    for the characters from 256 on, in order.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    content = json.loads(tokenizer)
    special = {t["id"] for t in content["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if i not in special}


class Encoder:
    """Token ids of whole texts, with the ids of frequent words remembered.

    Where a text holds one of the file's added tokens, such as <|endoftext|>, that
    is one token with its own id, and the parts around it are encoded separately.
    """

    def __init__(self, tokenizer: str, remembered: int = 200_000):
        # tiktoken merges bytes in the order of their ids, as the file does, and several times faster.
        self.merge = tiktoken.Encoding("bytes", pat_str=PRETOKENS, mergeable_ranks=byte_vocabulary(tokenizer), special_tokens={})
        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.loads(tokenizer)["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.at_added = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def _ids(self, text: str) -> bytes:
        return array("I", self.merge.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit numbers."""
        parts = self.at_added.split(text)
        return b"".join(self.added[p] if i % 2 else self._plain(p) for i, p in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return self._ids(text)
        known, found = self.known, []
        for span in SPAN.findall(text):
            ids = known.get(span)
            if ids is None:
                ids = self._ids(span)
                if len(known) < self.remembered:
                    known[span] = ids
            found.append(ids)
        return b"".join(found)


class Packer:
    """Packs the documents of one task; ``add`` and ``finish`` yield rows of ``SCHEMA``."""

    def __init__(self, task: int, tiers=TIERS, pool_tokens: int = POOL_TOKENS):
        self.tiers, self.pool_tokens, self.task = sorted(tiers), pool_tokens, task
        self.base = task << 33
        self.sequences = self.waiting = self.pieces = 0
        self.of_tier = dict.fromkeys(self.tiers, 0)
        self.pool: list[tuple] = []  # (length, order, doc_id, start, doc_tokens, ids), sorted

    def _wait(self, doc_id, start: int, total: int, ids: np.ndarray) -> None:
        if len(ids):
            self.pieces += 1
            insort(self.pool, (len(ids), self.pieces, doc_id, start, total, ids))
            self.waiting += len(ids)

    def _take(self, at: int) -> tuple:
        piece = self.pool.pop(at)
        self.waiting -= piece[0]
        return piece[2:]

    def _emit(self, pieces: list[tuple], context: int) -> Iterator[tuple]:
        sequence_id, turn, offset = self.base + self.sequences, self.of_tier[context], 0
        for doc_id, start, total, ids in pieces:
            crc = zlib.crc32(ids.tobytes())
            yield doc_id, start, len(ids), crc, total, sequence_id, offset, context, self.task, turn
            offset += len(ids)
        self.sequences += 1
        self.of_tier[context] += 1

    def _fill(self, context: int) -> Iterator[tuple]:
        """One full window: the longest document of its tier, then what fits best."""
        gap, window = context, []
        while gap:
            at = bisect_right(self.pool, gap, key=lambda p: p[0]) - 1
            doc_id, start, total, ids = self._take(max(at, 0))
            if len(ids) > gap:
                self._wait(doc_id, start + gap, total, ids[gap:])
                ids = ids[:gap]
            window.append((doc_id, start, total, ids))
            gap -= len(ids)
        yield from self._emit(window, context)

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        longest, total = self.tiers[-1], len(ids)
        whole = total - total % longest
        for start in range(0, whole, longest):
            yield from self._emit([(doc_id, start, total, ids[start : start + longest])], longest)
        self._wait(doc_id, whole, total, ids[whole:].copy())
        if self.waiting > self.pool_tokens:
            yield from self.pack(self.pool_tokens // 8)

    def pack(self, leave: int) -> Iterator[tuple]:
        """Fill windows, each of the tier of the longest waiting document, until ``leave`` tokens wait."""
        while self.pool and self.waiting > leave:
            tier = next(t for t in self.tiers if t >= self.pool[-1][0])
            while tier > self.waiting and tier != self.tiers[0]:
                tier = self.tiers[self.tiers.index(tier) - 1]
            if tier > self.waiting:
                return
            yield from self._fill(tier)

    def finish(self) -> Iterator[tuple]:
        yield from self.pack(0)
        if self.pool:
            yield from self._emit([self._take(0) for _ in range(len(self.pool))], self.tiers[-1])


def in_steps(pieces: DataFrame, tiers=TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Rows of ``SCHEMA`` with ``step_id`` instead of ``task`` and ``turn``.

    Only one count per task and context size is put in order, not the pieces.
    """
    counts = pieces.where("offset = 0").groupBy("context", "task").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("context").orderBy("task"))
    earlier = counts.select("context", "task", (so_far - F.col("n")).alias("earlier"))
    step = F.floor((F.col("earlier") + F.col("turn")) * F.col("context") / step_tokens)
    tier = F.array_position(F.array(*map(F.lit, sorted(tiers))), F.col("context")) - 1
    return pieces.join(earlier, ["context", "task"]).select(
        *(c for c in pieces.columns if c not in ("task", "turn")), (step * len(tiers) + tier).alias("step_id")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, tiers=TIERS, end_id: int = END_OF_DOCUMENT, step_tokens: int = STEP_TOKENS
) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence.

    ``tokenizer`` is the text of a tokenizers JSON file with a byte-level
    vocabulary. A document is its token ids with ``end_id`` behind them; a null or empty text
    is ``end_id`` alone. ``context`` is the sequence's length; only the last
    sequence of a task may be shorter and needs padding. ``step_id`` groups
    sequences of one context size to steps of ``step_tokens`` tokens. Rows that
    repeat a doc_id are packed as documents of their own; a null doc_id stays
    null. Other columns of ``docs`` aren't read.
    """

    def run(batches: Rows) -> Rows:
        encoder, packer = Encoder(tokenizer), Packer(TaskContext.get().partitionId(), tiers)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in batch:
                rows.extend(packer.add(doc_id, np.frombuffer(encoder.encode(text or "") + end, dtype="<u4")))
            yield rows
        yield list(packer.finish())

    return in_steps(written(map_rows(docs.select("doc_id", "text"), run, SCHEMA), "pieces"), tiers, step_tokens)
