"""Toxicity on held-out documents, benchmark leaks against a full search, and the whole pipeline."""

import os
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinerank.llm import decontaminate, queries, toxicity
from rows import documents, odd_texts

# Invented insults and sentences; none of them is real text.
INSULTS = ["grobnik", "flutterwit", "sporkhead"]


def _talk(rng, n):
    return [rng.choice("the a of river stone lamp green walks sings under seven table cloud paper".split()) for _ in range(n)]


@pytest.fixture(scope="module")
def lexicon(spark):
    rng, rows = random.Random(1), []
    for i in range(400):
        words = _talk(rng, rng.randint(20, 200))
        if i % 4 == 0:
            for _ in range(len(words) // 20 + 1):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        elif i % 4 == 1:
            words[3:3] = ["museum", "grobnik"]  # a harmless phrase around an insult
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (1, None), (9999, 1)], "doc_id bigint, toxic int")
    return toxicity.learn_lexicon(documents(spark, rows), labels)


def _scores(spark, lexicon, texts):
    found = toxicity.score_documents(documents(spark, list(enumerate(texts))), lexicon).orderBy("doc_id").collect()
    return [r.score for r in found]


def test_disguised_insults_count_and_exceptions_do_not(spark, lexicon):
    plain = " ".join(_talk(random.Random(2), 40))
    toxic = [f"{plain} {x} {plain} flutterwit" for x in ("sporkhead", "SPORKHEAD!!", "sp0rkhe4d", "ѕроrkhеаd", "spörkhead", "$porkhead")]
    clean = [plain, f"{plain} museum grobnik {plain}", None, "", " "]
    scores = _scores(spark, lexicon, toxic + clean)
    assert min(scores[:len(toxic)]) >= 0.7 and max(scores[len(toxic):]) < 0.5


def test_insults_count_after_any_sign_and_in_any_form_of_letters(spark, lexicon):
    plain = " ".join(_talk(random.Random(2), 40))
    # Made-up disguises of the invented insult.
    signs = [f"{sign}sporkhead" for sign in "\u201c\u2018\u00ab\u00a1\u2014\u2026\u00a0\u3000\u300c\U0001f600"]
    fullwidth = "".join(chr(ord(c) + 0xfee0) for c in "SPORKhead")
    bold = "".join(chr(ord(c) - ord("a") + 0x1d41a) for c in "sporkhead")
    inside = [mark.join("sporkhead") for mark in "\u0301\u0336\u200b\u200d\u00ad\ufe0f\u20dd"]
    scores = _scores(spark, lexicon, [f"{plain} {x} {plain} {x}" for x in [*signs, fullwidth, bold, *inside]])
    assert min(scores) >= 0.7


def test_folding_keeps_words_of_other_scripts_apart():
    for word in ("किताब", "กุ้ง", "がく", "한국어", "北京"):
        assert toxicity.fold(word) == toxicity.fold(unicodedata.normalize("NFD", word)) and " " not in toxicity.fold(word)[1:-1]
    assert len({toxicity.fold(word) for word in ("कि", "की", "क", "が", "か", "한", "하")}) == 7


def test_every_row_gets_a_score(spark, lexicon):
    texts = odd_texts(100)
    scores = _scores(spark, lexicon, texts)
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    assert toxicity.score_documents(documents(spark, []), lexicon).collect() == []


def test_without_labels_of_both_kinds_scores_are_constant(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    for marks, want in (([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)):
        learned = toxicity.learn_lexicon(docs, spark.createDataFrame(marks, "doc_id bigint, toxic int"))
        assert np.allclose(_scores(spark, learned, ["a", None]), want)


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    scored = queries.document_toxicity(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    row = scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("right"),
                     F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))).alias("caught"),
                     F.avg(F.when(F.col("toxic") == 0, F.col("predicted"))).alias("alarms")).first()
    assert row.right > 0.97 and row.caught > 0.85 and row.alarms < 0.01


def _fewest_edits(item, words):
    row = [0] * (len(words) + 1)
    for n, x in enumerate(item, 1):
        last, row[0] = row[0], n
        for j, y in enumerate(words, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_leaks_equal_a_full_search(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(5, 60)))) for i in range(40)]
    items += [(40, items[3][1]), (41, None), (42, "too short"), (None, " ".join(rng.choices(vocabulary, k=9)))]
    rows = [(i, t) for i, t in enumerate(odd_texts(10))]
    for i in range(100, 300):
        words = rng.choices(vocabulary, k=rng.randint(0, 150))
        _, text = items[rng.randrange(40)]
        leak = text.split()
        for _ in range(rng.randint(0, len(leak) // 4) if i % 2 else 0):  # some with more edits than allowed
            at = rng.randrange(len(leak))
            leak[at:at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
        at = rng.randint(0, len(words))
        rows.append((i, " ".join(words[:at] + leak + words[at:])))
    rows += [(None, items[5][1])]
    docs = documents(spark, rows).repartition(3)
    table = spark.createDataFrame(items, "item_id bigint, text string").selectExpr("*", "1 AS doc_id", "2 AS words")
    got = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_items(docs, table).collect()}
    want = {}
    for doc_id, text in rows:
        words = decontaminate.words_of(text or "")[:400]
        for item_id, item in items:
            item = decontaminate.words_of(item or "")
            if len(item) >= 5 and (edits := _fewest_edits(item, words)) <= decontaminate.allowed_edits(len(item)):
                want[doc_id, item_id] = edits
    assert set(got) <= set(want) and all(got[k] == want[k] for k in got)
    exact = {k for k, edits in want.items() if edits == 0}
    assert exact <= set(got) and len(got) >= 0.97 * len(want) > len(exact)
    assert decontaminate.find_items(docs, table.where("false")).collect() == []
    assert decontaminate.find_items(documents(spark, []), table).collect() == []


def test_leaks_are_found_whose_first_words_are_replaced_or_missing():
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices([f"w{n}" for n in range(3000)], k=size))) for i, size in enumerate([6, 10, 20, 39, 60] * 20)]
    index = decontaminate.ItemIndex(items)
    changes = [lambda w: ["before", "other", *w[1:]], lambda w: ["before", w[0], "other", *w[2:]], lambda w: ["before", *w[1:]], lambda w: w[1:]]
    for change in changes:  # the new words stand in no item
        texts = [" ".join([*change(text.split()), "and", "more"]) for _, text in items]
        for order in (texts, texts[::-1]):
            found = {(order[text], item) for text, item, *_ in decontaminate.matches(index, order)}
            assert found == {(text, item) for item, text in enumerate(texts)}


def test_pipeline_stages_keep_the_columns_and_most_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    total, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), name)
        assert docs.columns == columns
    assert 0.75 * total < docs.count() < total
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() == docs.count()


def test_pipeline_stages_judge_rows_whose_ids_are_missing_or_repeat(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where("length(text) > 60").orderBy("item_id").first().text
    rng = random.Random(7)
    plain, copied, other = (" ".join(_talk(rng, 80)) for _ in range(3))

    def left(stage, rows):
        some = spark.createDataFrame([(i, text, "en", "made-up", len(text)) for i, text in rows], docs.schema)
        return sorted(((r.doc_id, r.text) for r in stage(spark, some, tables).collect()), key=str)
    assert left(corpus_pipeline.drop_benchmark_leaks, [(None, item), (5, item), (5, plain), (None, other)]) == [(5, plain), (None, other)]
    rows = [(None, copied), (8, copied), (7, copied), (7, copied), (7, plain), (None, other), (None, other)]
    assert left(corpus_pipeline.keep_one_of_near_duplicates, rows) == sorted([(7, copied), (7, plain), (None, other)], key=str)


def test_pipeline_stages_take_odd_and_empty_tables(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for some in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, some, tables).count() <= docs.count()
