"""Cutting a text where a byte-level BPE tokenizer with the usual split pattern always cuts it.

The pattern puts a space that stands before a visible character into the token of that character, and
no token reaches across such a space.  So the text can be cut before each of these spaces, the parts
encoded by themselves, and the results joined: the ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinerank.llm.common import WordTable

_CUT = re.compile(r" (?=\S)")
_INNER = re.compile(r" (?!\S)")
WORDS_PER_TEXT = 200


def cut_words(text: str) -> list[str]:
    """Parts of ``text``, in order; their concatenation is ``text``."""
    parts = _CUT.split(text) if _INNER.search(text) else text.split(" ")
    first = parts[0]
    parts = [" " + p for p in parts]
    parts[0] = first
    return parts


def _encode_plain(texts: list[str], table: WordTable) -> list[bytes]:
    """Ids of texts that are cut at each of their spaces; Arrow splits them and numbers their different words."""
    pieces = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    coded, ends = pieces.flatten().dictionary_encode(), pieces.offsets.to_numpy()
    firsts = ends[:-1]  # a text has at least one piece, and its first one follows no space
    words = [" " + word for word in coded.dictionary.to_pylist()]
    places = coded.indices.to_numpy().copy()
    places[firsts] = np.arange(len(words), len(words) + len(texts))
    values = pa.array(next(iter(table.values_of([words + [t.partition(" ")[0] for t in texts]]))), pa.large_binary())
    joined = values.take(pa.array(places))
    stops = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)[ends].tolist()
    data = memoryview(joined.buffers()[2] or b"")
    return [bytes(data[start:end]) for start, end in zip(stops, stops[1:])]


def encode_texts(texts: list[str], table: WordTable) -> list[bytes]:
    """Ids of each text, joined from those of its words in ``table``, which a ``WordEncoder`` fills."""
    plain = [_INNER.search(t) is None for t in texts]
    found = iter(_encode_plain(list(compress(texts, plain)), table) if any(plain) else ())
    others = map(b"".join, table.values_of([cut_words(t) for t, simple in zip(texts, plain) if not simple]))
    return [next(found if simple else others) for simple in plain]


class WordEncoder:
    """Token ids of many words at once, as bytes of ``dtype`` per word.

    Words that begin where a text is always cut are joined into texts of ``WORDS_PER_TEXT``, which saves the library a call's
    work per word and still fits the processor's caches; the tokens' sizes in bytes tell where each word's ids end.
    """

    def __init__(self, vocabulary: bytes, dtype: np.dtype | None = None, least_ids: int = 0):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}  # a letter per byte
        sizes |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.sizes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        self.dtype = dtype or np.dtype("<u2" if max(len(self.sizes), least_ids) <= 1 << 16 else "<u4")

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, words: list[str]) -> list[bytes]:
        joined = [w for w in words if _CUT.match(w)]
        texts = ["".join(joined[at:at + WORDS_PER_TEXT]) for at in range(0, len(joined), WORDS_PER_TEXT)] or [""]
        ids, ends = np.concatenate(self._ids(texts)), np.cumsum([len(w.encode()) for w in joined])
        reached, found = np.cumsum(self.sizes[ids]), {}
        if joined and reached[-1] == ends[-1]:
            data, width, start = ids.tobytes(), self.dtype.itemsize, 0
            for word, end in zip(joined, (np.searchsorted(reached, ends, "right") * width).tolist()):
                found[word], start = data[start:end], end
        rest = [w for w in words if w not in found]
        found.update(zip(rest, (x.tobytes() for x in self._ids(rest))))
        return [found[w] for w in words]
