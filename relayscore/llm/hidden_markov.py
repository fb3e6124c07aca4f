"""Score texts with a hidden Markov model of their words.

The latent states are trained with Baum-Welch: each task runs the forward and
backward recursions over its texts and adds up how often it expects each state to
emit each word and to follow each other state; Spark sums these counts over all
tasks, and they are the next model. The likelihood of a text is exact, from the
forward recursion with scaling.

Words that make up at least one in ``2 ** FREQUENT_BITS`` tokens have emissions of
their own. There can't be more than ``2 ** FREQUENT_BITS`` of them, so the model
fits into every task however large the corpus is. All other words are emitted by
way of a class, which their last letters choose: the state emits the class, and the
class the word, by the word's count in the corpus. These counts are joined, not
shipped with the tasks, and no such word is frequent enough to make a hot key.

Texts are cut into chunks. What a chunk does to each state it may begin in is a
small matrix; these are combined along a long text, and then all chunks are
independent of each other.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayscore.llm.frames import slices, written
from relayscore.session import scratch

STATES = 8
ROUNDS = 3
FREQUENT_BITS = 15
CLASSES = 1_024
CHUNK = 4_096
# Padded tokens of the chunks that are computed side by side.
SIDE_BY_SIDE = 2**19
# Different words that a task holds at a time.
KNOWN_WORDS = 2**18
# Each state begins with so many tokens that are spread like those of the whole corpus.
PRIOR_TOKENS = 100
END = 0
# Keys of words begin with this bit; symbols are far below.
RARE = 1 << 63


class Model(NamedTuple):
    """The first state's distribution, that of the next one for each state, and each symbol's emissions by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def words(text: str | None) -> list[bytes]:
    """The words of a text, ASCII letters in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _key(word: bytes) -> int:
    """A digest of a word, whose last bits are the class that its last letters choose."""
    return RARE | xxhash.xxh3_64_intdigest(word) & -CLASSES | zlib.crc32(word[-3:]) % CLASSES


class _Codes(dict[bytes, int]):
    """A word's symbol if it has emissions of its own, else its key; known words needn't be digested again."""

    def __init__(self, symbols: dict[int, int]):
        self.symbols = symbols

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        key = _key(word)
        self[word] = code = self.symbols.get(key, key)
        return code


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) for the words of all texts, the same word once for every ``KNOWN_WORDS`` different ones."""
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        keys = np.fromiter(map(_key, counts), np.uint64, len(counts)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in slices(batches):
        for text in batch["text"].to_pylist():
            counts.update(words(text))
            if len(counts) >= KNOWN_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def _encoded(symbols: dict[int, int]):
    """Each text as symbols, and the keys of its words without emissions of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Codes(symbols)
        for batch in slices(batches):
            codes, rare = [], []
            for text in batch["text"].to_pylist():
                found = np.array([*map(known.__getitem__, words(text)), END], dtype=np.uint64)
                is_rare = found >= RARE
                rare.append(found[is_rare].view(np.int64))
                codes.append(np.where(is_rare, 1 + found % CLASSES, found).astype("<u2").tobytes())
            ends = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, np.concatenate(rare)) if rare else pa.array([], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(codes, pa.binary()), lists], names=["doc_id", "held_out", "codes", "rare"]
            )

    return run


def forward(model: Model, chunks: list[np.ndarray], before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk, the log likelihood and the distribution of the state behind it.

    ``before`` is the distribution of each chunk's first state.
    """
    logs, behind = np.zeros(len(chunks)), np.array(before, dtype=np.float64)
    for group in _groups(chunks):
        tokens = _Tokens(model, [chunks[i] for i in group])
        behind[group] = tokens.forward(behind[group])
        logs[group] = tokens.logs()
    return logs, behind


def _groups(chunks: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Numbers of chunks that are computed side by side, longest first."""
    lengths = np.array([len(c) for c in chunks], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    at = 0
    while at < len(order):
        size = max(1, SIDE_BY_SIDE // int(lengths[order[at]]))
        yield order[at : at + size]
        at += size


class _Tokens:
    """Chunks from the longest to the shortest, one token of each at a time."""

    def __init__(self, model: Model, chunks: list[np.ndarray]):
        self.model, self.n = model, len(chunks)
        lengths = np.array([len(c) for c in chunks])
        padded = np.zeros((self.n, lengths[0]), dtype=np.uint16)
        for row, c in zip(padded, chunks):
            row[: len(c)] = c
        there = np.arange(lengths[0])[:, None] < lengths
        self.owners = np.nonzero(there)[1]
        self.codes = padded.T[there]
        self.ends = np.concatenate([[0], np.cumsum(there.sum(axis=1))])
        self.last = self.ends[lengths - 1] + np.arange(self.n)
        self.emitted = model.emit[self.codes]
        self.states = np.empty_like(self.emitted)  # after each token, given all tokens up to it
        self.scales = np.empty(len(self.codes))

    def _steps(self) -> list[slice]:
        return [slice(a, b) for a, b in zip(self.ends[:-1].tolist(), self.ends[1:].tolist())]

    def forward(self, before: np.ndarray) -> np.ndarray:
        now, move, one = before.copy(), self.model.move, np.ones(before.shape[1])
        for at in self._steps():
            n = at.stop - at.start
            joint = now[:n] * self.emitted[at]
            scale = joint @ one
            self.scales[at] = scale
            state = self.states[at]
            np.divide(joint, scale[:, None], out=state)
            np.matmul(state, move, out=now[:n])
        return now

    def logs(self) -> np.ndarray:
        return np.bincount(self.owners, weights=np.log(self.scales), minlength=self.n)

    def backward(self, behind: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """The distribution of the state at each token, given the whole text; ``moves`` gets the expected changes.

        ``behind`` is the likelihood of what follows each chunk, by its last state.
        """
        message, ahead, back = behind.copy(), None, self.model.move.T.copy()
        for at in reversed(self._steps()):
            n, state = at.stop - at.start, self.states[at]
            if ahead is not None:
                np.matmul(ahead, back, out=message[: len(ahead)])
            total = np.einsum("ij,ij->i", state, message[:n])[:, None]
            if ahead is not None:
                moves += state[: len(ahead)].T @ (ahead / total[: len(ahead)])
            message[:n] /= total
            ahead = self.emitted[at] * message[:n]
            state *= message[:n]
        return self.states


def chunked(model: Model, texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The chunks of all texts, the text of each, its first state's distribution, and the likelihood of what follows.

    The latter is given by the next chunk's first state, and 1 behind the last chunk.
    """
    pieces = [[t[i : i + CHUNK] for i in range(0, len(t), CHUNK)] for t in texts]
    long = [c for p in pieces if len(p) > 1 for c in p]
    k = len(model.start)
    logs, ends = forward(model, [c for c in long for _ in range(k)], np.tile(np.eye(k), (len(long), 1)))
    logs, ends, at = logs.reshape(-1, k), ends.reshape(-1, k, k), 0
    before, future = [], []
    for p in pieces:
        first, last = [model.start], [np.ones(k)]
        if len(p) > 1:
            own, through = logs[at : at + len(p)], ends[at : at + len(p)]
            weights = np.exp(own - own.max(axis=1, keepdims=True))
            at += len(p)
            for w, e in zip(weights[:-1], through[:-1]):
                state = (first[-1] * w) @ e
                first.append(state / state.sum())
            last.append(weights[-1])
            for w, e in zip(weights[-2:0:-1], through[-2:0:-1]):
                message = w * (e @ last[-1])
                last.append(message / message.max())
        before += first
        future += last[::-1]
    owners = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    return [c for p in pieces for c in p], owners, np.array(before).reshape(-1, k), np.array(future).reshape(-1, k)


def expected_counts(model: Model, texts: list[np.ndarray]) -> Model:
    """How often each state is expected to begin a text, to follow each state, and to emit each symbol."""
    k = len(model.start)
    counts = Model(np.zeros(k), np.zeros((k, k)), np.zeros_like(model.emit))
    chunks, owners, before, future = chunked(model, texts)
    goes_on = np.append(owners[1:] == owners[:-1], False)
    behind = future @ model.move.T
    for group in _groups(chunks):
        tokens = _Tokens(model, [chunks[i] for i in group])
        tokens.forward(before[group])
        moves = np.zeros((k, k))
        states = tokens.backward(behind[group], moves)
        # From the last token of a chunk to the first of the next one.
        last, on = states[tokens.last][goes_on[group]], group[goes_on[group]]
        moves += (last / behind[on]).T @ future[on]
        counts.move[:] += moves * model.move
        counts.start[:] += states[: len(group)][~goes_on[group - 1]].sum(axis=0)
        for s in range(k):
            counts.emit[:, s] += np.bincount(tokens.codes, weights=states[:, s], minlength=len(model.emit))
    return counts


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(c, "<u2") for c in batch["codes"].to_pylist()]


def _count_task(model: Model):
    """One task's expected counts: a row for each symbol, then the moves from each state, then the first states."""
    names = ["row", *(f"state_{s}" for s in range(len(model.start)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            counts = np.vstack([c.reshape(-1, len(model.start)) for c in reversed(expected_counts(model, _texts(batch)))])
            total = counts if total is None else total + counts
        if total is not None:
            rows = np.nonzero(total.any(axis=1))[0]
            yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), *map(pa.array, total[rows].T.copy())], names=names)

    return run


def _smoothed(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    return (counts + prior) / (counts + prior).sum(axis=-1, keepdims=True)


def _train(encoded: DataFrame, overall: np.ndarray, states: int, rounds: int) -> Model:
    """The model after ``rounds`` of Baum-Welch over all of ``encoded``; ``overall`` is each symbol's share."""
    noise = np.random.default_rng(1).uniform(0.5, 1.5, (states, len(overall)))
    model = Model(
        np.full(states, 1 / states),
        _smoothed(9 * states * np.eye(states), np.ones(states)),
        _smoothed(noise * overall, np.zeros(len(overall))).T.copy(),
    )
    names = [f"state_{s}" for s in range(states)]
    schema = ", ".join(["row int", *(f"{c} double" for c in names)])
    for _ in range(rounds):
        parts = encoded.select("codes").mapInArrow(_count_task(model), schema)
        table = parts.groupBy("row").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
        counts = np.zeros((len(overall) + states + 1, states))
        counts[table["row"].to_numpy()] = np.column_stack([table[c].to_numpy() for c in names])
        emit, move, start = counts[: len(overall)], counts[len(overall) : -1], counts[-1]
        one = np.ones(states)
        model = Model(_smoothed(start, one), _smoothed(move, one), _smoothed(emit.T, PRIOR_TOKENS * overall).T.copy())
    return model


def _likelihoods(model: Model, by_symbol: np.ndarray):
    """For each text, its number of tokens and known frequent ones, their base score, and the model's log10 likelihood.

    ``by_symbol`` has for each symbol whether it is known, its base score, and the
    class's share in the likelihood of one of its words.
    """
    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch)
            chunks, owners, before, _ = chunked(model, texts)
            logs = np.bincount(owners, weights=forward(model, chunks, before)[0], minlength=len(texts)) / math.log(10)
            known, base, within = np.array([by_symbol[t].sum(axis=0) for t in texts]).T
            columns = [[len(t) for t in texts], known.astype(np.int64), base, logs + within]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names[:3]), *map(pa.array, columns)], names=names)

    return run


def score_texts(docs: DataFrame, held_out: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """One row per document: how likely its words are to a model of all documents that aren't ``held_out``.

    Words are separated by ASCII white space, ASCII letters count as lower case, and
    each text ends with a token of its own. ``n_tokens`` counts these tokens,
    ``n_known`` those that the training texts have, ``train_tokens`` all tokens of
    the training texts. ``base_score`` adds up log10((c + 1) / (N + V + 1)) over the
    tokens, from their counts c, the N training tokens and V different ones;
    ``score`` is the log10 probability of the text under the hidden Markov model.
    Null and empty texts consist of their end. Rows that repeat a doc_id are scored
    one by one. Without training texts nothing is known, and every class is equally
    likely. Other columns of ``docs`` aren't read.
    """
    with scratch(docs.sparkSession, "hidden-markov") as keep:
        rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
        training = rows.where("not held_out")
        counts = keep(training.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
        n_texts = training.count()
        in_all = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
        n_tokens, n_different = in_all["n"] + n_texts, in_all["v"] + (n_texts > 0)

        # At most 2 ** FREQUENT_BITS words can have this share of all tokens.
        is_frequent = F.col("n") * F.lit(2**FREQUENT_BITS) >= F.lit(n_tokens)
        frequent = sorted(counts.where(is_frequent).select("n", "word").collect(), reverse=True)
        symbol = 1 + F.pmod("word", F.lit(CLASSES))
        classes = counts.where(~is_frequent).groupBy(symbol.alias("symbol")).agg(F.sum("n").alias("n"), F.count("*").alias("v"))
        by_class = {r["symbol"]: r for r in classes.collect()}
        symbols = {r["word"] % 2**64: 1 + CLASSES + i for i, r in enumerate(frequent)}
        in_class = np.array([[by_class[s]["n"], by_class[s]["v"]] if s in by_class else [0, 0] for s in range(1, 1 + CLASSES)])
        of_symbol = np.concatenate([[n_texts], in_class[:, 0], [r["n"] for r in frequent]])

        encoded = keep(
            rows.mapInArrow(_encoded(symbols), "doc_id long, held_out boolean, codes binary, rare array<long>")
            .withColumn("row", F.monotonically_increasing_id())
        )
        model = _train(encoded.where("not held_out"), (of_symbol + 1) / (of_symbol + 1).sum(), states, rounds)

        by_symbol = np.zeros((len(of_symbol), 3))
        own = np.r_[0, 1 + CLASSES : len(of_symbol)]
        by_symbol[own, 0] = of_symbol[own] > 0
        by_symbol[own, 1] = np.log10(of_symbol[own] + 1)
        by_symbol[1 : 1 + CLASSES, 2] = -np.log10(in_class.sum(axis=1) + 1)
        scored = encoded.select("row", "doc_id", "held_out", "codes").mapInArrow(
            _likelihoods(model, by_symbol),
            "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double",
        )
        of_rare = (
            encoded.select("row", F.explode("rare").alias("word")).join(counts.where(~is_frequent), "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
        )
        logs = F.coalesce("rare_logs", F.lit(0.0))
        result = scored.join(of_rare, "row", "left").select(
            "doc_id", "held_out", "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            (F.col("base") + logs - F.col("n_tokens") * math.log10(n_tokens + n_different + 1)).alias("base_score"),
            (F.col("score") + logs).alias("score"),
        )
        return written(result, "text-scores")
