"""Group near-duplicate documents with HyperMinHash.

A document is its set of five-word shingles. Each of 128 registers keeps the
smallest hash of the set under a function of its own, compressed to the number
of leading zeros and ten bits of mantissa. Documents that agree in all registers
of a band become candidates, an estimate of their similarity from all registers
(corrected for registers that agree by accident) drops the unlikely ones, and
the full sets confirm the rest.

Documents with equal sets are one vertex from the start, so exact copies cost
nothing. In a bucket of many documents, each is compared with one pivot first.
Most buckets are then one component. In the others, every document outside the
largest component visits the bucket's blocks and counts the shingles that it
shares with their members; only links to other components leave the task. Blocks
hold sets of similar size, as sets of very different sizes can't share enough, and
the visitors of a block are dealt out to several tasks. So no link between
components is skipped, and no bucket is expanded into its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayscore.llm.components import connected_components
from relayscore.llm.frames import Rows, map_rows, mixed, tasks, word_hashes, written
from relayscore.session import scratch

SHINGLE = 5
REGISTERS, BAND = 128, 4
MANTISSA_BITS = 10
# Estimates this far below the threshold (four standard deviations) are still confirmed.
SLACK = 0.15
PIVOT_ROUNDS = 2
# Shingles in a block of a bucket, and visitors that meet it in one task.
BLOCK_SHINGLES, VISITORS = 1 << 19, 2_048
_RANDOM = np.random.default_rng(1)
_FLIPS = _RANDOM.integers(0, 2**63, REGISTERS, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, ASCII letters in lower case."""
    hashes = word_hashes((text or "").encode("utf-8", "replace").lower().split())
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = mixed(total + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(total)


def registers(found: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hash under each function, 16 bits each."""
    least = np.full(REGISTERS, 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(found), 1024):
        least = np.minimum(least, ((found[i : i + 1024, None] ^ _FLIPS) * _FACTORS).min(axis=0))
    fraction, exponent = np.frexp(least.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63)
    return (zeros * 2**MANTISSA_BITS + (2 * fraction - 1) * 2**MANTISSA_BITS).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray, n_a, n_b) -> np.ndarray:
    """Jaccard similarity from registers, less the share that agrees by accident.

    Two independent minima of n_a and n_b hashes fall into the same step of the
    mantissa with probability 2^-bits / (2 ln 2) * n_a n_b / (n_a + n_b)^2.
    """
    by_accident = 2.0**-MANTISSA_BITS / (2 * np.log(2)) * n_a * n_b / (n_a + n_b) ** 2
    return ((a == b).mean(axis=-1) - by_accident) / (1 - by_accident)


def _full_sets(batches: Rows) -> Rows:
    for batch in batches:
        sets = [(vertex, shingles(text)) for vertex, text in batch]
        yield [(vertex, found.view(np.int64), (found >> np.uint64(32)).astype("<u4").tobytes()) for vertex, found in sets]


def _sign(batches: Rows) -> Rows:
    for batch in batches:
        rows = []
        for doc_id, text_hash, text in batch:
            found = shingles(text)
            rows.append((doc_id, text_hash, len(found), hashlib.md5(found.tobytes()).digest(), registers(found).tobytes()))
        yield rows


def _likely(least: float):
    """Keep the pairs (a, b, n_a, n_b, registers of a and b) whose estimate reaches ``least``."""

    def run(batches: Rows) -> Rows:
        for batch in batches:
            rows = []
            for a, b, n_a, n_b, of_a, of_b in batch:
                if estimate(np.frombuffer(of_a, "<u2"), np.frombuffer(of_b, "<u2"), n_a, n_b) >= least:
                    rows.append((a, b))
            yield rows

    return run


class _Block:
    """The shingles of a bucket's block in one sorted list, to count what a document shares with each member."""

    def __init__(self, members: list[tuple]):
        ids, components, sizes, sets = zip(*members)
        self.ids, self.components, self.sizes = np.array(ids), np.array(components), np.array(sizes)
        every = np.frombuffer(b"".join(sets), "<u4")
        order = every.argsort(kind="stable")
        self.shingles, self.owners = every[order], np.repeat(np.arange(len(ids)), self.sizes)[order]

    def shared(self, shingles: np.ndarray) -> np.ndarray:
        first = self.shingles.searchsorted(shingles, "left")
        found = self.shingles.searchsorted(shingles, "right") - first
        within = np.arange(found.sum()) - np.repeat(found.cumsum() - found, found)
        return np.bincount(self.owners[np.repeat(first, found) + within], minlength=len(self.ids))


def _across(percent: int):
    """Pairs from different components of a bucket's block; its members come first, then the visitors.

    Shingles are compared by half of their bits, which can only add to what two
    sets share: a few pairs too many, none too few.
    """

    def run(batches: Rows) -> Rows:
        here, members, block = None, [], None
        for batch in batches:
            rows = []
            for *place, visits, doc, component, n, halves in batch:
                if place != here:
                    here, members, block = place, [], None
                if not visits:
                    members.append((doc, component, n, halves))
                    continue
                if not members:
                    continue
                block = block or _Block(members)
                shared = block.shared(np.frombuffer(halves, "<u4"))
                linked = (100 * shared >= percent * (block.sizes + n - shared)) & (block.components != component)
                rows.extend((min(doc, int(i)), max(doc, int(i))) for i in block.ids[linked])
            yield rows

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share ``percent`` of their union."""
    of_a, of_b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    with_both = pairs.join(of_a, "a").join(of_b, "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return with_both.where(100 * shared.cast("long") >= percent * union).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, percent: int = 75, block_shingles: int = BLOCK_SHINGLES, visitors: int = VISITORS
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept and text_hash.

    Documents are linked when their shingle sets share ``percent`` of their
    union; a component is everything that links reach, named by its smallest
    doc_id, which is the document to keep. A text of fewer words than a shingle
    is one shingle; null texts and texts without words have none and stay alone.
    Two documents at the threshold share no band with a probability of 5 in a
    million. Rows that repeat a doc_id are documents of their own, told apart by
    ``text_hash`` (xxhash64 of the text); all that bear their component's name are
    kept. Other columns of ``docs`` aren't read.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    with scratch(docs.sparkSession, "near-duplicates") as keep:
        return written(_groups(texts, percent, block_shingles, visitors, keep), "near-duplicate-groups")


def _groups(
    docs: DataFrame, percent: int, block_shingles: int, visitors: int, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    least = percent / 100 - SLACK
    signed = keep(map_rows(docs, _sign, "doc_id long, text_hash long, n_shingles long, set_id binary, registers binary"))
    # One vertex per set. Its number holds once it is written; ``row`` is a document that has the set.
    vertices = keep(
        signed.where("n_shingles > 0").groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_hash")).alias("row"),
            F.first("n_shingles").alias("n"), F.first("registers").alias("registers"),
        ).withColumn("id", F.monotonically_increasing_id())
    )
    width = 2 * BAND
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda i: F.xxhash64(i, F.col("registers").substr(i * width + 1, F.lit(width))),
    )
    bands = vertices.select("id", F.explode(keys).alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("n_members")).where("n_members > 1").select("key")
    members = keep(bands.join(shared, "key"))
    rows = vertices.join(members.select("id").distinct(), "id").select("id", "row")
    texts = docs.join(rows, F.col("doc_id").eqNullSafe(F.col("row.doc_id")) & (F.col("text_hash") == F.col("row.text_hash")))
    sets = keep(map_rows(texts.select("id", "text"), _full_sets, "id long, shingles array<long>, halves binary").dropDuplicates(["id"]))

    links, labelled = None, members.withColumn("component", F.col("id"))
    for turn in range(PIVOT_ROUNDS):
        order = F.xxhash64("id", F.lit(turn))
        pivots = labelled.groupBy("key").agg(
            F.min_by(F.struct("id", "component"), order).alias("pivot"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        ).where("low < high")
        pairs = (
            labelled.join(pivots, "key").where("component != pivot.component")
            .select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct()
        )
        a, b = (vertices.select("id", "n", "registers").toDF(x, f"n_{x}", f"of_{x}") for x in "ab")
        likely = map_rows(
            pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "n_b", "of_a", "of_b"), _likely(least), "a long, b long"
        )
        new = keep(_confirmed(likely, sets, percent))
        links = new if links is None else links.union(new)
        components = connected_components(links, keep)
        labelled = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))

    met = map_rows(_meetings(labelled, vertices, sets, percent, block_shingles, visitors, keep), _across(percent), "a long, b long")
    components = connected_components(links.union(keep(_confirmed(met.distinct(), sets, percent))), keep)

    linked = vertices.select("id", "doc_id").join(components, "id")
    names = linked.groupBy("component").agg(F.min("doc_id").alias("name"))
    of_vertex = linked.select("id", "component").join(names, "component").select("id", "name")
    of_set = vertices.join(of_vertex, "id", "left").select("set_id", F.coalesce("name", "doc_id").alias("component_id"))
    return signed.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash"
    ).select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")


def _meetings(
    labelled: DataFrame, vertices: DataFrame, sets: DataFrame, percent: int, block_shingles: int, visitors: int,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """The blocks of buckets with several components, each followed by the documents that visit it."""
    homes = (
        labelled.groupBy("key", "component").agg(F.count("*").alias("n"))
        .groupBy("key").agg(
            F.max_by("component", F.struct("n", "component")).alias("home"),
            F.ceil((F.sum("n") - F.max("n")) / visitors).cast("int").alias("slices"),
        ).where("slices > 0")
    )
    # Sets that share enough of their union lie on the same level of size or on neighbouring ones.
    step = max(math.log(100 / percent), 1e-6) * (1 + 1e-6)
    apart = keep(
        labelled.join(homes, "key").join(vertices.select("id", "n"), "id")
        .withColumn("level", F.floor(F.log("n") / step).cast("int"))
    )
    levels = apart.groupBy("key", "level").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("parts"))

    def one_of(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def each_of(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    place = ["key", "level", "part", "slice"]
    columns = [*place, "visits", "id", "component", "n"]
    blocks = apart.join(levels, ["key", "level"]).withColumns({"part": one_of("parts"), "visits": F.lit(False)}).withColumn("slice", each_of("slices"))
    guests = (
        apart.where("component != home").withColumns({"slice": one_of("slices"), "visits": F.lit(True)})
        .withColumn("level", F.explode(F.array(*(F.col("level") + i for i in (-1, 0, 1)))))
        .join(levels, ["key", "level"]).withColumn("part", each_of("parts"))
    )
    with_sets = blocks.select(columns).union(guests.select(columns)).join(sets.select("id", "halves"), "id").select(*columns, "halves")
    return with_sets.repartition(tasks(sets.sparkSession), *place).sortWithinPartitions(*place, "visits")
