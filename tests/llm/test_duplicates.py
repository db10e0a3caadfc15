"""Exact and near duplicates against comparisons of all pairs."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from cinerank.llm import exact_dedup, simhash
from cinerank.llm.binary_fuse import build_filter, may_contain
from cinerank.llm.components import connected_components
from cinerank.llm.gray_index import gray_rank, near_links
from rows import documents, odd_texts


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 3000, 200_000])
def test_filter_knows_all_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(0, 1 << 63, n).astype(np.uint64)
    made = build_filter(np.concatenate([keys, keys[:5]]))
    assert may_contain(keys, **made).all()
    others = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    assert may_contain(others, **made).mean() < 0.01
    assert n < 3000 or len(made["table"]) < 1.4 * n


def _classes(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return groups


def test_exact_duplicates_equal_brute_force(spark):
    texts = [t and t[:200] for t in odd_texts(40)]
    rng = random.Random(5)
    rows = [(i, rng.choice(texts)) for i in range(300)] + [(i, "HOT copy") for i in range(300, 450)]
    rows += [(900 + i, t) for i, t in enumerate(["Ünder", "ünder", "under", "UNDER", "only"])] + [(7, rows[7][1])]
    rows += [(None, "only"), (None, "nameless"), (None, "nameless")]
    docs = documents(spark, rows).repartition(5)
    digests = exact_dedup.text_digests(docs)
    known = digests.where("doc_id % 2 = 0")
    new = digests.where("doc_id % 2 = 1 or doc_id is null")
    got = exact_dedup.deduplicate(exact_dedup.Snapshot(known), known, new, docs).collect()
    want = []
    for text, ids in _classes(rows).items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_exact_duplicates_with_an_empty_side(spark):
    digests = exact_dedup.text_digests(documents(spark, [(1, "a"), (2, "A"), (3, None)]))
    docs, none = documents(spark, [(1, "a"), (2, "A"), (3, None)]), digests.where("false")
    for known, new in ((none, digests), (digests, none)):
        got = exact_dedup.deduplicate(exact_dedup.Snapshot(known), known, new, docs).collect()
        assert {(r.doc_id, r.keep_id) for r in got} == {(1, 2), (2, 2), (3, 3)}
    assert exact_dedup.deduplicate(exact_dedup.Snapshot(none), none, none, docs).collect() == []


def test_a_batch_much_larger_than_its_snapshot_is_screened_in_parts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_BUCKET", 50)
    docs = documents(spark, [(n, f"text {n % 500}") for n in range(600)])
    digests = exact_dedup.text_digests(docs)
    known, new = digests.where("doc_id = 0"), digests.where("doc_id > 0")
    snapshot = exact_dedup.Snapshot(known)
    dealt, _ = exact_dedup._in_parts(exact_dedup._groups(new, snapshot.buckets), snapshot)
    assert max(row["count"] for row in dealt.groupBy("bucket", "part").count().collect()) <= 100
    got = {row.doc_id: (row.keep_id, row.group_size) for row in exact_dedup.deduplicate(snapshot, known, new, docs).collect()}
    assert got == {n: (n % 500 + 500, 2) if n % 500 < 100 else (n, 1) for n in range(600)}


def _brute_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_stars_chains_and_random_links(spark):
    rng = random.Random(3)
    links = [(1000 + i, 1001 + i) for i in range(40)] + [(2000, 2000 + i) for i in range(1, 60)] + [(7, 7), (-5, 3), (3, -5)]
    links += [(rng.randint(1, 80) + 100, rng.randint(1, 80) + 100) for _ in range(50)]
    got = connected_components(spark.createDataFrame(links + [(None, 4), (4, None)], "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == _brute_components({n for x in links for n in x}, links)
    assert len(got) == len({n for x in links for n in x})
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def _brute_fingerprint(text, n=3):
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    for blank in "\t\n\v\f\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(max(len(words) - n + 1, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_count_bits_of_shingles():
    for text in [t or "" for t in odd_texts(150)] + ["A b", "a a a a a a", "İ I ı i x"]:
        assert simhash.fingerprint(text) == _brute_fingerprint(text), repr(text[:80])


def test_gray_rank_inverts_the_gray_code():
    n = np.arange(5000, dtype=np.uint64)
    assert (gray_rank(n ^ (n >> np.uint64(1))) == n).all()


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_join_all_fingerprints_within_the_distance(spark, bits):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1}
    for v in rng.sample(sorted(values), 100):  # copies at distances around the limit, some in one band
        flips = rng.sample(range(64), rng.randint(1, bits + 1)) if rng.random() < 0.5 else [8 * 3 + b for b in rng.sample(range(8), bits)]
        values.add(v ^ sum(1 << b for b in flips))
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    order = sorted(values)
    linked = [(signed[a], signed[b]) for i, a in enumerate(order) for b in order[i + 1:] if (a ^ b).bit_count() <= bits]
    got = near_links(spark.createDataFrame([(s,) for s in signed.values()], "value bigint").repartition(4), bits)
    assert all(((r.a ^ r.b) & ((1 << 64) - 1)) for r in got.collect())
    assert (_brute_components(signed.values(), [tuple(r) for r in got.collect()]) == _brute_components(signed.values(), linked))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    rows, texts = [], [" ".join(rng.choice(words) for _ in range(400)) for _ in range(12)]
    for i in range(150):
        text = rng.choice(texts).split(" ")
        text[rng.randrange(400)] = "changed"
        rows.append((i + 10, " ".join(text) if i % 3 else rng.choice(texts)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "one"), (None, texts[0]), (None, "alone here without id"), (11, rows[1][1])]
    got = simhash.near_duplicates(documents(spark, rows).repartition(4)).collect()
    prints = [_brute_fingerprint(t or "") for _, t in rows]
    nodes = range(len(rows))
    sets = _brute_components(nodes, [(a, b) for a in nodes for b in nodes if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    least = {s: min((rows[n][0] for n in nodes if sets[n] == s and rows[n][0] is not None), default=None) for s in set(sets.values())}
    want = [(rows[n][0], prints[n] - (1 << 64) if prints[n] >> 63 else prints[n], least[sets[n]]) for n in nodes]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert len(set(least.values())) < len(rows) / 3
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
