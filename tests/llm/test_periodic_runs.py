"""Runs of repeated words against a search that tries every period at every place."""

import random

from cinerank.llm import periodic_runs, queries
from rows import documents, odd_texts


def plain_runs(words):
    """``start, period, length`` of all runs."""
    runs = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                block = words[start:start + period]
                if not any(period % d == 0 and block == block[:d] * (period // d) for d in range(1, period)):
                    runs.add((start, period, end - start))
            start = end - period + 1
    return sorted(runs)


def collapsed(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts(seed=7):
    rng = random.Random(seed)
    texts = []
    for _ in range(150):
        words = [rng.choice("ab") for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            block = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 12))]
            words += (block * rng.randint(1, 9))[:-rng.randint(1, len(block))] + [rng.choice("abxyz") for _ in range(rng.randint(0, 5))]
        texts.append(" ".join(words))
    block = [str(i) for i in range(700)]
    texts += [" ".join(block * 5), " ".join(["go"] * 9000 + ["on"] + ["go"] * 20), " ".join(["x", "y", "x"] * 3000)]
    return texts


def test_runs_equal_plain_search(spark):
    texts = looping_texts() + odd_texts()
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(documents(spark, enumerate(texts))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 9000 else None
        found = [tuple(r) for r in got[i].runs]
        if runs is not None:
            assert found == runs, text
        assert got[i].collapsed == collapsed(words, found)
    assert [tuple(r) for r in got[151].runs] == [(0, 1, 9000), (9001, 1, 20)]
    assert [tuple(r) for r in got[152].runs] == [(0, 3, 9000)]


def test_many_tiles_make_one_run(spark):
    words = ["a", "b", "c"] * 20000 + ["end"]
    row = periodic_runs.collapse_runs(documents(spark, [(1, " ".join(words))])).first()
    assert [tuple(r) for r in row.runs] == [(0, 3, 60000)] and row.collapsed == "a b c end"


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "a a a a a a"), (None, "a a a a a a"), (3, None), (3, "")]
    got = queries.run_digests(documents(spark, rows)).collect()
    assert sorted(r.n_runs for r in got) == [0, 0, 1, 1]
    assert all((r.start is None) == (r.n_runs == 0) and r.runs_sha256 and r.collapsed_sha256 for r in got)
    assert queries.run_digests(documents(spark, [])).count() == 0
