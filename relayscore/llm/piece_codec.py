"""Encode and decode texts with a SentencePiece model, giant documents in parallel.

A BPE encoding is the one sequence of pieces in which every two neighbours are
also how the model encodes just the two of them. So encoding is a search for the
best path over pieces, where a step costs nothing if the neighbours fit and minus
infinity if not. That makes it a scan in max-plus algebra: a chunk of a document
is a transfer matrix from the piece that reaches into it to the piece that leaves
it, matrices combine associatively, and once the piece at each cut is known every
chunk is traced back on its own.

The matrices are sparse: pairs of a first and a last piece with a path of weight
0 between them. No piece spans the gap between two words, so only the words at
the cuts need the search, and the text between them is encoded as it is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayscore.llm.frames import Rows, map_rows, slices, written

CHUNK_CHARS = 32_768
SPACE = "▁"  # stands for a space inside pieces
# Serialised settings that switch off a model's own text normalisation: no
# character map, no added or removed white space.
PLAIN_TEXT = bytes.fromhex("1a08" "1200" "1800" "2000" "2800")
START = (0, 0)  # the state before the first piece
GROUP = 64  # neighbouring matrices that one task combines
MATRIX = "matrix array<struct<a: int, b: int, c: int, d: int>>"

State = tuple[int, int]  # characters of a piece before and behind a cut


class Codec:
    """A BPE model with the searches around cuts."""

    def __init__(self, model: bytes):
        self.normaliser = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model + PLAIN_TEXT)
        n = self.plain.get_piece_size()
        pieces = [self.plain.id_to_piece(i) for i in range(n)]
        special = [self.plain.is_control(i) or self.plain.is_unknown(i) or self.plain.is_byte(i) for i in range(n)]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.longest = max(map(len, self.ids), default=1)
        self.splits_words = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        written = [
            bytes([int(p[3:5], 16)]) if self.plain.is_byte(i) else b"" if special[i] else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        # The bytes of all pieces in one row, to look up many ids at once.
        self.letters = np.frombuffer(b"".join(written), dtype=np.uint8)
        self.lengths = np.array([len(w) for w in written])
        self.starts = self.lengths.cumsum() - self.lengths
        self.fit = lru_cache(1 << 14)(self._fit)

    def piece_ids(self, piece: str) -> list[int]:
        """One id, or the ids of the bytes of an unknown character."""
        return [self.ids[piece]] if piece in self.ids else self.plain.encode(piece)

    def _fit(self, left: str, right: str) -> bool:
        return self.plain.encode(left + right) == (self.piece_ids(left) if left else []) + self.piece_ids(right)

    def paths(self, text: str, before: int, start: int, stop: int) -> dict[int, int]:
        """For each end of a path of fitting pieces from ``start``, where its last piece begins.

        ``before`` is where the piece that ends at ``start`` begins (``start`` if there is none).
        """
        begins = {start: before}
        for end in range(start + 1, stop + 1):
            for begin in range(max(start, end - self.longest), end):
                if begin in begins and (end - begin == 1 or text[begin:end] in self.ids):
                    if self.fit(text[begins[begin] : begin], text[begin:end]):
                        begins[end] = begin
                        break
        return begins

    def gaps(self, text: str, start: int, stop: int) -> tuple[int, int] | None:
        """The first and the last beginning of a word in a stretch of text."""
        if not self.splits_words:
            return None
        found = re.compile(f"(?<=[^{SPACE}]){SPACE}")
        first = found.search(text, start, stop)
        if first is None:
            return None
        last = stop - 1
        while not (text[last] == SPACE and text[last - 1] != SPACE):
            last -= 1
        return first.start(), last

    def entries(self, text: str, cut: int) -> list[State]:
        """All pieces that may hold the last character before a cut."""
        return [
            (a, b)
            for a in range(1, min(cut, self.longest) + 1)
            for b in range(min(len(text) - cut, self.longest - a) + 1)
            if a + b == 1 or text[cut - a : cut + b] in self.ids
        ]

    def transfer(self, text: str, start: int, stop: int, last: bool) -> list[tuple[State, State]]:
        """The chunk's matrix: pairs of states at its two cuts with a path between them."""

        def exits(begins: dict[int, int]) -> list[State]:
            ends = [stop] if last else range(stop, min(stop + self.longest, len(text) + 1))
            return [(stop - begins[e], e - stop) for e in ends if e in begins and begins[e] < stop]

        reach = min(len(text), stop + self.longest - 1)
        entries = self.entries(text, start) if start else [START]
        gaps = self.gaps(text, start + 1, stop)
        if gaps is None:
            return [(e, f) for e in entries for f in exits(self.paths(text, start - e[0], start + e[1], reach))]
        first, final = gaps
        fitting = [e for e in entries if start + e[1] <= first and first in self.paths(text, start - e[0], start + e[1], first)]
        tail = exits(self.paths(text, final, final, reach))
        return [(e, f) for e in fitting for f in tail]

    def trace(self, text: str, start: int, stop: int, entry: State, leave: State) -> list[int]:
        """The ids of the pieces behind the entry piece up to the one that leaves the chunk."""

        def back(begins: dict[int, int], at: int, end: int) -> list[int]:
            pieces = []
            while end > at:
                pieces.append(text[begins[end] : end])
                end = begins[end]
            return [i for p in reversed(pieces) for i in self.piece_ids(p)]

        before, begin, end = start - entry[0], start + entry[1], stop + leave[1]
        gaps = self.gaps(text, start + 1, stop)
        if gaps is None:
            return back(self.paths(text, before, begin, end), begin, end)
        first, final = gaps
        head = back(self.paths(text, before, begin, first), begin, first)
        return head + self.plain.encode(text[first:final]) + back(self.paths(text, final, final, end), final, end)

    def decode(self, ids: np.ndarray, first: bool = True) -> str:
        """The text of a chunk's ids, without the space that stands before every document."""
        lengths = self.lengths[ids]
        within = np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
        text = self.letters[np.repeat(self.starts[ids], lengths) + within].tobytes().decode("utf-8", "replace")
        return text[1:] if first and text.startswith(" ") else text


Matrix = list[tuple[State, State]]


def combined(matrices: list[Matrix]) -> Matrix:
    """One matrix for neighbouring stretches: the outer states with a path through all of them."""
    if len(matrices) == 1:
        return matrices[0]
    half = len(matrices) // 2
    onward = defaultdict(list)
    for enter, leave in combined(matrices[half:]):
        onward[enter].append(leave)
    return sorted({(enter, last) for enter, leave in combined(matrices[:half]) for last in onward[leave]})


def states_at_cuts(matrices: list[Matrix], enter: State, leave: State) -> list[State]:
    """The piece at each cut of the path from ``enter`` to ``leave``, these two included."""
    reached = [{enter}]
    for matrix in matrices:
        reached.append({f for e, f in matrix if e in reached[-1]})
    states = [leave]
    for matrix, before in zip(reversed(matrices), reversed(reached[:-1])):
        states.append(next(e for e, f in matrix if f == states[-1] and e in before))
    return states[::-1]


def _in_order(parts: list[dict]) -> tuple[list[int], list[Matrix]]:
    """The numbers of neighbouring stretches and their matrices."""
    parts = sorted(parts, key=lambda p: p["n"])
    return [p["n"] for p in parts], [[((m["a"], m["b"]), (m["c"], m["d"])) for m in p["matrix"]] for p in parts]


def _combine(batches: Rows) -> Rows:
    for batch in batches:
        yield [(key, n, [(*e, *f) for e, f in combined(_in_order(parts)[1])]) for key, n, parts in batch]


def _resolve(batches: Rows) -> Rows:
    for batch in batches:
        rows = []
        for key, parts, a, b, c, d in batch:
            numbers, matrices = _in_order(parts)
            enter, leave = ((a, b), (c, d)) if a is not None else (START, next(f for e, f in combined(matrices) if e == START))
            states = states_at_cuts(matrices, enter, leave)
            rows.extend((key, n, *states[i], *states[i + 1]) for i, n in enumerate(numbers))
        yield rows


def scan(matrices: DataFrame) -> DataFrame:
    """From (key, n, matrix) of each text's chunks, the states (a, b) and (c, d) at each chunk's ends.

    A parallel scan: ``GROUP`` neighbouring matrices become one, level by level,
    until a text has no more than that. Then the states at the outer ends are known,
    and each level gives its groups' states to the level below.
    """

    def grouped(level: DataFrame) -> DataFrame:
        return level.groupBy("key", F.floor(F.col("n") / GROUP).alias("n")).agg(F.collect_list(F.struct("n", "matrix")).alias("parts"))

    levels = [matrices]
    while not levels[-1].where(F.col("n") >= GROUP).isEmpty():
        levels.append(written(map_rows(grouped(levels[-1]), _combine, f"key long, n long, {MATRIX}"), "matrices"))
    ends = "a int, b int, c int, d int"
    unknown = [F.lit(None).cast("int").alias(c) for c in "abcd"]
    states = map_rows(grouped(levels.pop()).select("key", "parts", *unknown), _resolve, f"key long, n long, {ends}")
    while levels:
        states = map_rows(grouped(levels.pop()).join(states, ["key", "n"]).select("key", "parts", *"abcd"), _resolve, f"key long, n long, {ends}")
    return states


def encode(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per chunk of a document: doc_id, chunk from 0 and its ids.

    The ids of a document's chunks in order are what the model gives for the
    whole text. Texts up to ``chunk_chars`` characters are one chunk; a null or
    empty text is one chunk without ids. Rows that repeat a doc_id are encoded
    one by one; other columns aren't read.
    """

    def cut(batches: Rows) -> Rows:
        codec = Codec(model)
        margin = codec.longest
        for batch in batches:
            rows = []
            for doc_id, text in batch:
                text = codec.normaliser.normalize(text) if text else ""
                if len(text) <= chunk_chars:
                    rows.append((doc_id, 0, 0, None, 0, 0, None, np.array(codec.plain.encode(text), dtype=np.int32)))
                    continue
                key = xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1
                for n, at in enumerate(range(0, len(text), chunk_chars)):
                    end = min(at + chunk_chars, len(text))
                    near = text[max(0, at - margin) : end + margin]
                    start = min(at, margin)
                    matrix = codec.transfer(near, start, start + end - at, end == len(text))
                    rows.append((doc_id, n, key, near, start, start + end - at, [(*e, *f) for e, f in matrix], None))
            yield rows

    def trace(batches: Rows) -> Rows:
        codec = Codec(model)
        for batch in batches:
            yield [
                (doc_id, chunk, codec.trace(near, start, stop, (a, b), (c, d)))
                for doc_id, chunk, near, start, stop, a, b, c, d in batch
            ]

    schema = f"doc_id long, chunk int, key long, near string, start int, stop int, {MATRIX}, ids array<int>"
    chunks = written(map_rows(docs.select("doc_id", "text"), cut, schema), "chunks")
    giant = chunks.where("near is not null")
    # Copies of a text share their chunks' states.
    states = scan(giant.select("key", F.col("chunk").cast("long").alias("n"), "matrix").dropDuplicates(["key", "n"]))
    known = giant.join(states.withColumnRenamed("n", "chunk"), ["key", "chunk"]).select("doc_id", "chunk", "near", "start", "stop", *"abcd")
    output = "doc_id long, chunk int, ids array<int>"
    return chunks.where("near is null").select("doc_id", "chunk", "ids").union(map_rows(known, trace, output))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, chunk, ids) with the text of each chunk; a document is its chunks' texts in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in slices(batches):
            ids = batch["ids"].flatten().to_numpy()
            ends = np.cumsum(batch["ids"].value_lengths().fill_null(0).to_numpy())
            chunks = zip([0, *ends], ends, batch["chunk"].to_pylist())
            texts = pa.array([codec.decode(ids[a:b], chunk == 0) for a, b, chunk in chunks], type=pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "chunk", "ids", "text"])

    return encoded.select("doc_id", "chunk", "ids").mapInArrow(run, "doc_id long, chunk int, ids array<int>, text string")
