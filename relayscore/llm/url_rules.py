"""Judge URLs by allow and block rules with a sort-merge range join.

A host is turned into a key that reads from the top-level domain inwards
(``blog.example.net`` gives ``net.example.blog.``), so a host and all of its
subdomains form one interval of keys. URLs and rules are sorted by key; a sweep
keeps the rules whose interval is open on a stack, innermost on top.

Ranges of keys are cut at sampled URLs, with the page id behind the key, so that
a host that holds a large share of the pages spreads over many ranges. A rule
goes to every range that its interval touches.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayscore.llm.frames import Rows, map_rows, tasks

# URLs sampled per range to find its limits.
SAMPLED_PER_RANGE = 20
# The largest character: behind every key that starts with the text before it.
LAST = "\U0010ffff"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + F.lit(3), F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each with a dot behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Rows) -> Rows:
    """Rows (range, key, salt, page_id, host, path, verdict), sorted; rules have no page_id."""
    here, stack = None, []  # of [key, {path: (host, verdict)}, lengths of the paths]
    for batch in batches:
        out = []
        for part, key, _, page_id, host, path, verdict in batch:
            if part != here:
                here, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append([key, {}, set()])
                stack[-1][1].setdefault(path, (host, verdict))
                stack[-1][2].add(len(path))
                continue
            rule = decided = None
            for _, paths, lengths in reversed(stack):
                fits = next((path[:n] for n in sorted(lengths, reverse=True) if path[:n] in paths), None)
                if fits is not None:
                    host_of, decided = paths[fits]
                    rule = host_of + fits
                    break
            out.append((page_id, host, path, rule, decided))
        yield out


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: host, path, the rule that decides and its verdict.

    ``pages`` has page_id and url; ``rules`` has host, path and verdict. A rule
    fits its host and all subdomains when the URL's path starts with the rule's
    path. The rule with the longest host wins, then the one with the longest
    path; of rules that are equal in both the first by verdict counts. Pages
    without a fitting rule, null URLs and URLs without ``://`` get ``default``.
    Repeated pages are judged one by one; rules with a null field are ignored;
    other columns aren't read.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns(
        {"key": host_key(F.col("host")), "salt": F.xxhash64("page_id", "path")}
    )
    n = tasks(spark)
    sample = urls.select("key", "salt").orderBy(F.xxhash64("salt"), "key").limit(n * SAMPLED_PER_RANGE).collect()
    limits = sorted((r["key"], r["salt"]) for r in sample)[SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]

    def place_urls(batches: Rows) -> Rows:
        for batch in batches:
            yield [(bisect_right(limits, (k, s)), k, s, i, h, p, None) for i, h, p, k, s in batch]

    def place_rules(batches: Rows) -> Rows:
        for batch in batches:
            yield [
                (part, k, -(2**63), None, h, p, verdict)
                for h, p, verdict, k in batch
                for part in range(bisect_right(limits, (k, -(2**63))), bisect_right(limits, (k + LAST, 0)) + 1)
            ]

    schema = "part int, key string, salt long, page_id long, host string, path string, verdict string"
    known = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna()
    placed = map_rows(urls, place_urls, schema).unionByName(
        map_rows(known.withColumn("key", host_key(F.col("host"))), place_rules, schema)
    )
    ordered = placed.repartition(n, "part").sortWithinPartitions("part", "key", F.col("verdict").isNull(), "verdict")
    found = map_rows(ordered, _sweep, "page_id long, host string, path string, rule string, verdict string")
    return found.fillna(default, ["verdict"])
