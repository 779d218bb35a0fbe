"""Exact, near and passage duplicates against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from odd_documents import frame, odd_rows, prose

from pubsheets.llm import components, exact_dedup, simhash


def test_exact_groups_equal_brute_force_with_hot_copies(spark):
    rows = odd_rows() + [(100 + i, "same  text", "en", "a") for i in range(500)] + [(1000, "same text", "en", "a")]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = Counter()
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        want.update((i, first, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    got = exact_dedup.duplicate_groups(frame(spark, rows).repartition(7)).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)


def test_dropping_copies_keeps_one_row_of_each_text_and_all_columns(spark):
    df = frame(spark)
    kept = exact_dedup.drop_duplicates(df)
    assert kept.columns == df.columns and kept.dtypes == df.dtypes
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t, *_ in odd_rows()})


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(7, 7), (None, 3), (900, 5)]
    found = components.connected_components(spark.createDataFrame(edges, "u long, v long"))
    want = {i: 100 for i in range(101, 161)} | {i: 5 for i in [*range(6, 60), 900]}
    assert {r["node"]: r["root"] for r in found.collect()} == want


def test_near_pairs_equal_popcounts():
    r = np.random.default_rng(3)
    v = r.integers(0, 1 << 63, 700, dtype=np.uint64)
    for k in range(350):
        v[350 + k] = v[k] ^ np.uint64(sum(1 << int(b) for b in r.choice(64, k % 7, replace=False)))
    near = np.bitwise_count(v[:, None] ^ v[None, :])
    for radius in (0, 1, 3, 6):
        i, j = simhash.near_pairs(v, radius)
        assert sorted(zip(i.tolist(), j.tolist())) == [(a, b) for a, b in np.argwhere(np.triu(near <= radius, 1)).tolist()]


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_near_duplicates_equal_brute_force(spark):
    rows = [r for r in odd_rows() if r[0] != 5]
    rows += [(20 + i, prose(40, 400) + f" end{i}", "en", "a") for i in range(60)]
    prints = {(i, t): plain_fingerprint(t) for i, t, *_ in rows}
    ids = sorted({i for i, _ in prints if i is not None})
    root = {i: i for i in ids}
    near = [(a[0], b[0]) for a in prints for b in prints if None not in (a[0], b[0])
            and (prints[a] ^ prints[b]).bit_count() <= 3 or a[0] is not None and a[0] == b[0]]
    for _ in ids:
        for a, b in near:
            if b is not None:
                root[a] = root[b] = min(root[a], root[b])
    got = simhash.near_duplicates(frame(spark, rows)).collect()
    assert Counter((r["doc_id"], r["fingerprint"]) for r in got) == Counter((i, prints[i, t]) for i, t, *_ in rows)
    assert all(r["component_id"] == root[r["doc_id"]] for r in got if r["doc_id"] is not None)
    kept = simhash.keep_one_per_group(frame(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(root.values()))


def test_large_bucket_in_slices_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rows = [(i, 1 << (i % 64) if i % 64 < 63 else -1 - i) for i in range(63)] + [(70, 0)]
    values = spark.createDataFrame(rows, "id long, fingerprint long")
    found = components.connected_components(simhash.links(values, 3)).collect()
    assert {r["root"] for r in found} == {0} and len(found) == 63
