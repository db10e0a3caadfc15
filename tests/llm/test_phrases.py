"""Frequent phrases and collocations against plain counting, over one shard and over many."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cinerank.llm import phrases
from rows import documents, odd_texts

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_counts(rows):
    counts, sizes = defaultdict(Counter), Counter()
    for group, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(SMALL)):
            words = re.findall("[^ \t]+", piece)
            sizes[group or "und"] += len(words)
            for n in range(1, 6):
                counts[group or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts, sizes


def plain_collocations(rows, support, top):
    counts, sizes = plain_counts(rows)
    result = []
    for group, found in counts.items():
        whole = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        covered = {p[i:i + n] for p, a in whole.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if a >= whole[p[i:i + n]]}
        ranked = []
        for p in whole.keys() - covered:
            score, k = min((1000 * whole[p] * sizes[group] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -whole[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(group, rank, p.decode(), -a, left, right, sizes[group], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def mixed_texts(seed=4):
    rng = random.Random(seed)
    words = ["new", "York", "city", "of", "the", "and", "é", "北京", "x=1", "O'Neil"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".", "\n", "\t"]) for _ in range(rng.randint(0, 80)))
             for _ in range(150)] + odd_texts(40)
    return [(rng.choice(["en", "fr", None]), text) for text in texts]


@pytest.mark.parametrize("shard_chars", [300, 1 << 24])
def test_collocations_equal_plain_counting(spark, shard_chars):
    rows = mixed_texts()
    docs = documents(spark, [(i, text, group) for i, (group, text) in enumerate(rows)], source=True).repartition(5)
    found = phrases.frequent_phrases(docs, 12, group_col="source", shard_chars=shard_chars)
    got = sorted(tuple(r) for r in phrases.collocations(found, 30).collect())
    assert got and got == plain_collocations(rows, 12, 30)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3_000_000_007
    counts = spark.createDataFrame([("en", "", 0, big * 1000), ("en", "a", 1, big), ("en", "b", 1, big + 5), ("en", "a b", 2, big - 1)],
                                   "group string, phrase string, n_words int, count bigint")
    row = phrases.collocations(counts, 5).first()
    assert row.score == 1000 * (big - 1) * big * 1000 // (big * (big + 5))


def test_empty_table(spark):
    docs = documents(spark, [], source=True)
    assert phrases.collocations(phrases.frequent_phrases(docs, 2, group_col="source"), 5).count() == 0
