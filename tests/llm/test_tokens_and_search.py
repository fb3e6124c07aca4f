"""Tokens, packing, URL rules and vector search against the plain way. Texts, URLs and vectors are made up."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relayscore.llm import inner_product_search, packing, piece_codec, url_rules

FOLDER = Path(os.environ.get("TOKENIZER_DIR", ""))
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizer files")
ODD = ["a", "aa", "'s", " the", "é", "漢字", "😀", " ", "  ", "\n", "\t", "\x1c", "\x85", "ing", "▁", "<s>", "<|endoftext|>", "12", "!!"]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    return ["".join(rng.choices(ODD, k=rng.randint(0, 300))) for _ in range(150)]


@needs_tokenizers
def test_pieces_by_chunks_equal_the_whole_encoding(spark, docs, odd_texts):
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()} | {1000 + i: t for i, t in enumerate(odd_texts)}
    texts[None] = texts[7]
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ids, decoded = defaultdict(list), defaultdict(str)
    for r in piece_codec.decode(piece_codec.encode(table, model, chunk_chars=61), model).orderBy("doc_id", "chunk").collect():
        ids[r["doc_id"]] += r["ids"]
        decoded[r["doc_id"]] += r["text"]
    for i, text in texts.items():
        assert ids[i] == whole.encode(text or "")
        assert decoded[i] == (text or "").replace("▁", " ")


@needs_tokenizers
def test_packed_pieces_hold_each_token_once(docs, spark, odd_texts):
    source = (FOLDER / "byte_bpe_50k.json").read_text()
    plain = Tokenizer.from_str(source)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()} | {1000 + i: t for i, t in enumerate(odd_texts)}
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    pieces = packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2), source, step_tokens=4096).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        part = ids[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert p["ids_crc32"] == zlib.crc32(np.array(part, dtype="<u4").tobytes()) and p["doc_tokens"] == len(ids[p["doc_id"]])
        of_doc[p["doc_id"]].append((p["start"], p["length"]))
        of_sequence[p["sequence_id"]].append((p["offset"], p["length"], p["context"]))
    for found, total in [(sorted(of_doc[i]), len(x)) for i, x in ids.items()] + [(sorted(x[:2] for x in s), None) for s in of_sequence.values()]:
        ends = np.cumsum([n for _, n in found])
        assert [a for a, _ in found] == [0, *ends[:-1]] and (total is None or ends[-1] == total)
    short = [s for s in of_sequence.values() if sum(n for _, n, _ in s) != s[0][2]]
    assert len(short) <= 2

    steps = defaultdict(set)
    for p in pieces:
        steps[p["context"], p["step_id"]].add(p["sequence_id"])
    assert len({step for _, step in steps}) == len(steps)
    for context in {c for c, _ in steps}:
        *full, last = [len(steps[s]) for s in sorted(steps) if s[0] == context]
        assert all(n * context == 4096 for n in full) and 0 < last * context <= 4096


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.example.net", "/", "allow")]


def test_urls_equal_a_check_of_every_rule(spark):
    rng = random.Random(2)
    hosts = ["example.net", "a.example.net", "b.A.Example.NET", "xexample.net", "example.com", "m.example.com", "org", "x.org", "net", "", "net.", "é.net"]
    urls = [f"{rng.choice(['http', ''])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/1', '/de/', '/fr/?q=/en/', '#/en/', '?x'])}" for _ in range(400)]
    urls += ["https://example.net/en/hot"] * 300 + [None, "", "example.net/en/", "http:/x"]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")

    def plain(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "allow"

    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_search_equals_all_inner_products(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(400)}
    vectors |= {400: None, 401: [1, None, 2, 3, 4, 5], 402: [0] * 6, 403: [10**9] * 6, 404: [1, 2], 450: [], 500: [7, 7]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = defaultdict(list)
    for r in inner_product_search.top_k(table, F.col("vec_id") % 50 == 0, block_rows=90).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    usable = {i: v for i, v in vectors.items() if v and None not in v}
    for q in [i for i in usable if i % 50 == 0]:
        scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        assert got[q] == [(i, -s) for s, i in sorted(scores)[:5]]
    assert inner_product_search.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
