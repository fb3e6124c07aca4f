"""Find personal data by patterns of form and by bootstrapped patterns of context.

E-mail addresses, IP addresses, card numbers and phone numbers of the usual form
are found first. They are the seeds of a bootstrap. The two words in front of an
identifier are its context pattern, and patterns and the identifiers that they
introduce form a graph. In each round, a pattern is worth the share of confirmed
ones among all different identifiers behind it, and a new identifier the mean of its
patterns. Those that are good enough are confirmed, and the places where they occur
open new patterns in the next round. What counts are identifiers that are confirmed
and stand behind a good pattern.

Most phrases that ever stand before an identifier stand before anything else too. By
its confirmed identifiers, each pattern can bear only so many others before its share
is too low for good. Every task gets these limits in a table of fixed size, and stops
listing what stands behind a pattern beyond its limit.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayscore.llm.frames import ASCII_LOWER, BASE, Rows, change_text, map_rows, mixed, written
from relayscore.session import scratch

KINDS = ("email", "ip", "card", "phone")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A number of one or more groups, as in (030) 1234 5678.
NUMBER = re.compile(r"[+(]*+[0-9]++(?:[\x20()./-]{1,3}[0-9]++)*+(?![^\s\"'`.,;:!?)\]}<>])")
# Any other word, together with what follows a spelled-out sign, as in jane (at) example (dot) org.
TOKEN = re.compile(r"\S++(?:\s?[\[({]\s?(?:at|dot)\s?[\])}]\s?\S++)*+", re.IGNORECASE)
WORD_START = re.compile(r"\S++")
EDGES = "\"'`.,;:!?()[]{}<>|=#*$%&"
CONTEXT_CHARS = 200

ROUNDS = 2
# What a pattern or an identifier must be worth.
TRUSTED = 0.6
# Patterns and identifiers share this many cells in the tables that tasks get.
CELL_BITS = 20
# Words whose digests a task keeps, and patterns that it follows, at a time.
KNOWN = 2**18


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else (2 * v - 9 if v > 4 else 2 * v) for i, v in enumerate(values)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @, the domain behind it and the run of permitted characters before it."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", at + 1)


def seeds(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all personal data of the usual forms, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


class _Words(dict[str, int]):
    """Digests of words without case and edge punctuation; 0 for those that consist of it."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN:
            self.clear()
        plain = word.translate(ASCII_LOWER).strip(EDGES)
        self[word] = digest = xxhash.xxh3_64_intdigest(plain.encode("utf-8", "replace")) | 1 if plain else 0
        return digest


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(BASE) + second).view(np.int64)


def context(text: str, start: int, words: _Words) -> int:
    """The digest of the two words in front of a position, or 0 with fewer."""
    before = [d for w in text[max(0, start - CONTEXT_CHARS) : start].split() if (d := words[w])][-2:]
    return int(_pairs(*np.array(before, dtype=np.uint64).reshape(2, 1))[0]) if len(before) == 2 else 0


def contexts(text: str, words: _Words) -> np.ndarray:
    """The same for the beginning of each word."""
    digests = np.array([words[w] for w in text.split()], dtype=np.uint64)
    real = digests != 0
    plain, before = digests[real], np.cumsum(real) - real
    found = np.zeros(len(digests), dtype=np.int64)
    if len(plain) > 1:
        found[before >= 2] = _pairs(plain[:-1], plain[1:])[before[before >= 2] - 2]
    return found


def tokens_at(text: str, places: list[int], taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(place, start, end) of what begins at the words with these numbers and touches no span of ``taken``."""
    starts = [m.start() for m in WORD_START.finditer(text)]
    at = last = 0
    ends = sorted((a, b) for a, _, b in taken)
    for i in places:
        if starts[i] < last:
            continue
        m = NUMBER.match(text, starts[i])
        start, end = m.span() if m else TOKEN.match(text, starts[i]).span()
        if not m:
            token = text[start:end].lstrip(EDGES)
            start, end = end - len(token), end - len(token) + len(token.rstrip(EDGES))
        while at < len(ends) and ends[at][1] <= start:
            at += 1
        if start < end and not (at < len(ends) and ends[at][0] < end):
            last = end
            yield i, start, end


def _identifier(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _scan(batches: Rows) -> Rows:
    words = _Words()
    for batch in batches:
        rows = []
        for doc_id, row_id, text in batch:
            text = text or ""
            spans = seeds(text)
            joined = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
            marks = [(a, k, b, context(text, a, words), _identifier(text[a:b])) for a, k, b in spans]
            counts = [sum(k == n for _, k, _ in spans) for n in range(len(KINDS))]
            rows.append((doc_id, row_id, *counts, hashlib.sha256(joined.encode()).hexdigest(), marks))
        yield rows


def _cells(digests: np.ndarray) -> np.ndarray:
    return digests.view(np.uint64) >> np.uint64(64 - CELL_BITS)


def _others(limits: np.ndarray):
    """Different pairs of context and identifier, and (context, None) where there are more than its limit.

    ``limits`` gives for each cell how many its contexts can bear.
    """

    def run(batches: Rows) -> Rows:
        words, followed = _Words(), {}

        def rows() -> list[tuple]:
            return [(c, i) for c, found in followed.items() for i in (found if found is not None else [None])]

        for batch in batches:
            for (text,) in batch:
                before = contexts(text or "", words)
                allowed = limits[_cells(before)]
                allowed[before == 0] = 0
                places = [i for i in np.flatnonzero(allowed).tolist() if followed.get(int(before[i]), ()) is not None]
                for i, a, b in tokens_at(text, places, seeds(text)) if places else ():
                    found = followed.setdefault(int(before[i]), set())
                    if found is not None:
                        found.add(_identifier(text[a:b]))
                        if len(found) > allowed[i]:
                            followed[int(before[i])] = None
            if len(followed) >= KNOWN:
                yield rows()
                followed.clear()
        yield rows()

    return run


def _occurrences(cells: np.ndarray):
    """(row_id, start, end, context, identifier) of what may be one of the identifiers in ``cells``."""

    def run(batches: Rows) -> Rows:
        words = _Words()
        for batch in batches:
            rows = []
            for row_id, text in batch:
                before = contexts(text or "", words)
                for i, a, b in tokens_at(text, np.flatnonzero(before).tolist(), seeds(text)) if len(before) else ():
                    identifier = _identifier(text[a:b])
                    if cells[(identifier % 2**64) >> (64 - CELL_BITS)]:
                        rows.append((row_id, a, b, int(before[i]), identifier))
            yield rows

    return run


SCANNED = (
    "doc_id long, row_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
    "marks array<struct<start: int, kind: int, end: int, context: long, identifier: long>>"
)
SPAN = "struct<start: int, kind: int, end: int, learned: boolean>"


def _cell_table(digests: DataFrame, column: str, value: Column) -> np.ndarray:
    """The largest value of each cell; a table of fixed size."""
    cell = F.shiftrightunsigned(column, 64 - CELL_BITS)
    table = digests.groupBy(cell.alias("cell")).agg(F.max(value.cast("int")).alias("value")).toArrow()
    found = np.zeros(2**CELL_BITS, dtype=np.int32)
    found[table["cell"].to_numpy()] = table["value"].to_numpy()
    return found


def _promising(confirmed: DataFrame, trusted: float) -> DataFrame:
    """(context, kind, n, n_all) of the contexts that stay trusted with at least one identifier more."""
    by_kind = confirmed.groupBy("context", "kind").agg(F.count("*").alias("n"))
    best = by_kind.groupBy("context").agg(F.max(F.struct("n", -F.col("kind"))).alias("best"), F.sum("n").alias("n_all"))
    return best.select("context", (-F.col("best.col2")).alias("kind"), "best.n", "n_all").where(F.col("n") >= trusted * (F.col("n_all") + 2))


def _learned(text_rows: DataFrame, confirmed: DataFrame, trusted: float, keep) -> tuple[DataFrame, DataFrame]:
    """The trusted patterns (context, kind) and the new identifiers (identifier, kind) that they introduce."""
    promising = keep(_promising(confirmed, trusted))
    limits = _cell_table(promising, "context", F.least(F.col("n") / trusted - 1, F.lit(2**31 - 1)))
    others = keep(map_rows(text_rows, _others(limits), "context long, identifier long").distinct())
    # A task may know a pattern's limit from another one in its cell, so all of them are counted again.
    listed = others.where("identifier is not null").join(confirmed, ["context", "identifier"], "left_anti")
    n_others = listed.groupBy("context").agg(F.count("*").alias("n_others"))
    patterns = keep(
        promising.join(others.where("identifier is null"), "context", "left_anti").join(n_others, "context", "left")
        .select("context", "kind", (F.col("n") / (F.col("n_all") + F.coalesce("n_others", F.lit(0)) + 1)).alias("trust"))
    )
    worth = listed.join(patterns, "context").groupBy("identifier").agg(
        F.avg("trust").alias("worth"), F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind")
    )
    good = F.lit(trusted)
    return patterns.where(F.col("trust") >= good).select("context"), keep(worth.where(F.col("worth") >= good).select("identifier", "kind"))


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS, trusted: float = TRUSTED) -> DataFrame:
    """One row per document with all spans of personal data in its whole text.

    ``n_email`` to ``n_phone`` count the spans of the usual forms and
    ``base_sha256`` is the digest of their list; ``found`` lists all spans as
    structs (start, kind, end, learned), offsets in characters and end exclusive,
    ordered by start and kind; kinds are numbers into ``KINDS``. ``row_id`` is a
    digest of doc_id and text, which tells rows with the same doc_id apart. Null and
    empty texts have no spans. Other columns of ``docs`` aren't read.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"), "text")
    with scratch(docs.sparkSession, "personal-data") as keep:
        scanned = keep(map_rows(rows, _scan, SCANNED))
        marks = scanned.select(F.explode("marks").alias("m")).where("m.context != 0")
        confirmed = keep(marks.select("m.context", "m.identifier", "m.kind").distinct())
        learned = places = patterns = None
        for _ in range(rounds):
            patterns, new = _learned(rows.select("text"), confirmed, trusted, keep)
            if new.isEmpty():
                break
            learned = new if learned is None else learned.union(new).dropDuplicates(["identifier"])
            cells = _cell_table(learned, "identifier", F.lit(1))
            at = map_rows(rows.select("row_id", "text"), _occurrences(cells), "row_id long, start int, end int, context long, identifier long")
            places = keep(at.join(learned, "identifier"))
            confirmed = keep(confirmed.union(places.select("context", "identifier", "kind")).dropDuplicates(["context", "identifier"]))
        usual = F.transform("marks", lambda m: F.struct(m["start"], m["kind"], m["end"], F.lit(False)).cast(SPAN))
        if places is None:
            found = scanned.withColumn("added", F.lit(None).cast(f"array<{SPAN}>"))
        else:
            span = F.struct("start", "kind", "end", F.lit(True)).cast(SPAN)
            added = places.join(patterns, "context", "left_semi").groupBy("row_id").agg(F.collect_set(span).alias("added"))
            found = scanned.join(added, "row_id", "left")
        spans = F.array_sort(F.concat(usual, F.coalesce("added", F.array().cast(f"array<{SPAN}>"))))
        return written(
            found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", spans.alias("found"), "row_id"), "personal-data-spans"
        )


def span_list(found: Column) -> Column:
    """``found`` as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _redacted(text: str | None, learned: list[dict] | None) -> str | None:
    if not text:
        return text
    spans = sorted([*seeds(text), *((s["start"], s["kind"], s["end"]) for s in learned or ())])
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    Spans of the usual forms are taken from the text itself, the learned ones
    from ``found``, the result of ``find_personal_data`` for ``docs``; few
    documents have any. Overlapping spans are replaced as one, by the first
    one's kind. Null texts stay null; columns keep their names, types and order.
    """
    learned = F.filter("found", lambda s: s["learned"])
    spans = found.select(F.col("row_id").alias("__row_id"), learned.alias("__learned")).where(F.size("__learned") > 0)
    joined = docs.join(spans.dropDuplicates(["__row_id"]), F.xxhash64("doc_id", "text") == F.col("__row_id"), "left").drop("__row_id")
    return change_text(joined, _redacted, "__learned")
