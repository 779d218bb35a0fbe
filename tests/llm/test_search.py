"""Ranked search, compared with scoring every pair of query and document."""

import math
import re
from collections import Counter, defaultdict

from odd_documents import frame, odd_rows, prose

from pubsheets.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_score(queries, docs, best):
    counted = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n_docs = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = defaultdict(list)
    for q, text in queries:
        found = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)))
            found += [(-score, i is None, i or 0)] * (score > 0)
        out[q] += [(None if missing else i, -s) for s, missing, i in sorted(found)[:best]]
    return {q: sorted(rows, key=repr) for q, rows in out.items() if rows}


def test_terms():
    assert lexical_search.terms_of("Ab-c_D9É\x7fé x") == [x.encode() for x in ("ab", "c", "d9É", "é x")]
    assert lexical_search.terms_of(None) == lexical_search.terms_of(" .,") == []


def test_search_finds_the_best_of_all_pairs(spark):
    docs = odd_rows() + [(100 + i, prose(i % 900, 5 + i % 90), "en", "a") for i in range(1500)]
    queries = [(i, prose(i * 7, 4 + i % 30)) for i in range(60)] + [
        (60, None), (61, " .,"), (62, "nothing-like it"), (63, "THE the winter"), (64, "winter"), (None, "lamp"), (65, "x" * 50_000)]
    asked = spark.createDataFrame(queries, "item_id int, text string").selectExpr("*", "1 as query", "2 as rank")
    got = defaultdict(list)
    rows = lexical_search.search(asked, frame(spark, docs)).collect()
    for r in rows:
        got[r["item_id"]].append((r["doc_id"], r["score"]))
    assert {q: sorted(x, key=repr) for q, x in got.items()} == every_score(queries, docs, 10)
    for q in got:
        own = sorted((r["rank"], -r["score"]) for r in rows if r["item_id"] == q)
        assert [k for k, _ in own] == list(range(1, len(own) + 1)) and own == sorted(own, key=lambda x: x[1])


def test_queries_in_several_blocks_and_empty_tables(spark, monkeypatch):
    docs = [(i, prose(i, 30), "en", "a") for i in range(80)]
    queries = [(i, prose(500 + i, 6)) for i in range(9)]
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 20)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = lexical_search.search(asked, frame(spark, docs), best=3).collect()
    assert {(r["item_id"], r["doc_id"], r["score"]) for r in got} == {
        (q, *x) for q, rows in every_score(queries, docs, 3).items() for x in rows}
    assert lexical_search.search(asked, frame(spark).limit(0)).count() == 0
    assert lexical_search.search(asked.limit(0), frame(spark)).columns == ["item_id", "rank", "doc_id", "score"]
