"""Token counts, token files and byte-level BPE agree with the tokenizer libraries on whole texts."""

import base64
import os
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm import byte_bpe, token_counts, token_files
from cinerank.llm.common import WordTable
from cinerank.llm.words import WordEncoder, cut_words, encode_texts
from rows import documents, odd_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _library_ids(vocabulary, texts):
    return [e.ids for e in Tokenizer.from_file(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(spark, vocabulary):
    texts = odd_texts(400)
    rows = list(enumerate(texts)) + [(None, "no id"), (3, texts[3])]
    got = token_counts.count_tokens(documents(spark, rows).repartition(3), vocabulary, limit=20).collect()
    want = [(i, len((t or "").encode()), len(ids), len(ids) > 20)
            for (i, t), ids in zip(rows, _library_ids(vocabulary, [t for _, t in rows]))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_token_files_hold_the_library_ids_in_id_order(spark, vocabulary):
    texts = odd_texts(300, seed=2)
    index = token_files.write_token_files(documents(spark, list(enumerate(texts))).repartition(4), vocabulary, end_id=2,
                                          sequence_length=16)
    got = token_files.checksum_tokens(token_files.with_starts(index)).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(got, _library_ids(vocabulary, texts), strict=True):
        whole = np.array(ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(whole), zlib.crc32(whole.tobytes())), texts[row.doc_id]
        start += len(whole)
    shard = token_files.TokenShard(got[0].path)
    ids, mask = shard.sequence(0)
    assert len(ids) == len(mask) == 16 and mask.all()
    assert np.shares_memory(ids, shard.flat[0])


def test_token_files_of_no_documents(spark, vocabulary):
    index = token_files.write_token_files(documents(spark, []), vocabulary, end_id=2)
    assert token_files.checksum_tokens(token_files.with_starts(index)).collect() == []


def test_bpe_equals_the_library_and_decodes_to_the_text(spark, rank_file):
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts(600, seed=3)
    docs = documents(spark, list(enumerate(texts)) + [(None, "no id"), (5, texts[5])]).repartition(3)
    got = byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), repr(text)
        assert bytes(row.decoded) == text.encode()


def test_bpe_decodes_missing_ids_to_nothing(spark, rank_file):
    encoded = spark.createDataFrame([(1, None), (2, [])], "doc_id bigint, ids array<int>")
    assert [bytes(r.decoded) for r in byte_bpe.decode(encoded, rank_file).collect()] == [b"", b""]
    assert byte_bpe.encode(documents(spark, []), rank_file).where(F.lit(True)).collect() == []


def test_cut_words_lose_nothing():
    for text in odd_texts(200, seed=4):
        assert "".join(cut_words(text or "")) == (text or "")


def test_word_table_starts_again_when_it_holds_too_many_words_or_characters():
    table = WordTable(lambda words: [w.upper() for w in words], limit=10, seed={"the": "THE"})
    for n in range(50):
        long = f"{n}" * 1000 if n % 7 == 0 else f"w{n}"
        texts = [["the", long, "the"], [], [long, f"v{n}"]]
        assert [list(found) for found in table.values_of(texts)] == [[w.upper() for w in text] for text in texts]
        assert len(table) <= 10 + 1 + 2
        assert sum(map(len, table)) <= 10 * WordTable.CHARS_PER_WORD + 2100


def test_texts_joined_from_words_have_the_library_ids(vocabulary):
    with open(vocabulary, "rb") as f:
        encoder = WordEncoder(f.read())
    texts = ["", " ", "a", " a", "a b", "a  b", "a b ", "a\n b", "\u00a0 x", "a \u2003b", "it's <|endoftext|> here", "b\0 c", "é " * 3000]
    texts += [t or "" for t in odd_texts(300, seed=8)]
    table = WordTable(encoder, 500)
    for part in (texts, texts[:1], texts[1:2], [], texts[::-1]):
        assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encode_texts(part, table)] == _library_ids(vocabulary, part)
