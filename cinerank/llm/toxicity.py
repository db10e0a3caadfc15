"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets, letters in other forms or with accents, and digits or signs
that stand for letters become plain letters, and whatever else is no letter or digit becomes a blank.  An Aho-Corasick automaton then finds all lexicon entries, which are words or starts of words, in one
pass.  A hit inside an exception phrase does not count.  The summed weight is divided by the length of the text, and a
logistic curve turns its logarithm into a score.

The lexicon, its exceptions and the curve are learned from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text, per_worker, ready, stored

# Letters of other alphabets and the Latin letters they look like.
LOOKALIKES = {"а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ё": "e", "һ": "h", "і": "i", "ї": "i", "ј": "j", "к": "k",
              "м": "m", "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "х": "x", "ԝ": "w",
              "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
# Digits and signs used in place of letters; i, l and 1 become one letter because 1 stands for both.
STAND_INS = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
LEAST_START, LONGEST_START = 4, 8
SPARE_LENGTH = 200  # characters added to every length, so that one weak hit doesn't condemn a short text


def _is_accent(mark: str) -> bool:
    """Whether a combining mark sits on a letter, as accents and points do, rather than spelling a sound of its own.

    Vowel signs of Indic and Southeast Asian scripts and Japanese voicing marks have other combining classes and stay.
    """
    place = unicodedata.combining(mark)
    general = any(word in unicodedata.name(mark, "") for word in ("COMBINING", "SELECTOR"))
    return 10 <= place <= 36 or place >= 200 or place < 2 and general


class _Folding(dict):
    """What each character becomes, worked out when it first occurs.

    Letters and digits become plain lower-case letters, accents and invisible format characters vanish, and all else
    becomes a blank.
    """

    def __missing__(self, code: int) -> str:
        plain = ""
        for c in unicodedata.normalize("NFKD", unicodedata.normalize("NFKD", chr(code)).lower()):
            c = LOOKALIKES.get(c, c)
            kind = unicodedata.category(c)
            if c in STAND_INS or c.isalnum():
                plain += STAND_INS.get(c, c)
            elif kind[0] == "M":
                plain += "" if _is_accent(c) else c
            elif kind != "Cf":
                plain += " "
        self[code] = plain = unicodedata.normalize("NFC", plain)
        return plain


_FOLDING = _Folding()


def fold(text: str) -> str:
    """``text`` folded, with a blank at both ends, so that `` word`` matches the start of a word."""
    return f" {unicodedata.normalize('NFKC', text).translate(_FOLDING)} "


@dataclass
class Lexicon:
    """Weights of folded entries, exception phrases, and the curve from weight to score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self):
        import ahocorasick
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found


def hits(folded: str, automaton) -> list[tuple[int, float]]:
    """Start and weight of the entries in a folded text that no exception phrase covers."""
    if not len(automaton):
        return []
    found, safe = [], []
    for end, (size, weight) in automaton.iter(folded):
        if weight is None:
            safe.append((end + 1 - size, end))
        else:
            found.append((end + 1 - size, end, weight))
    if safe:
        starts, ends = np.array(sorted(safe)).T
        ends = np.maximum.accumulate(ends)
        found = [h for h in found if (k := np.searchsorted(starts, h[0], "right")) == 0 or ends[k - 1] < h[1]]
    return [(start, weight) for start, _, weight in found]


def evidence(text: str, automaton) -> float:
    """Logarithm of the hits' weight per thousand characters; 0 without hits."""
    folded = fold(text)
    return math.log1p(1000 * sum(w for _, w in hits(folded, automaton)) / (len(folded) + SPARE_LENGTH))


def _starts_of_words(text: str) -> set[str]:
    """Entries that a text votes for: each word's starts, or the whole of a short word."""
    found = set()
    for word in set(fold(text).split()):
        if len(word) < LEAST_START:
            found.add(f" {word} ")
        else:
            found.update(f" {word[:n]}" for n in range(LEAST_START, min(len(word), LONGEST_START) + 1))
    return found


def _phrases_around_hits(text: str, automaton) -> set[str]:
    """Each hit's whole word, alone and with the word before or after it."""
    folded, found = fold(text), set()
    for start, _ in hits(folded, automaton):
        stop = folded.index(" ", start + 1)
        before = folded.rfind(" ", 0, start)
        after = folded.find(" ", stop + 1)
        found.add(folded[start:stop + 1])
        found.add(folded[max(before, 0):stop + 1])
        found.add(folded[start:(after if after > 0 else stop) + 1])
    return found


def _votes(docs: DataFrame, terms_of) -> DataFrame:
    """``term, toxic, clean``: numbers of documents of each label that have a term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, votes = batch.slice(at, 1000), (Counter(), Counter())
                for text, toxic in zip(part.column("text"), part.column("toxic").to_pylist()):
                    votes[toxic].update(terms_of(text.as_py()))
                terms = list(votes[0].keys() | votes[1].keys())
                yield pa.record_batch([pa.array(terms, pa.string()), pa.array([votes[1][t] for t in terms], pa.int64()),
                                       pa.array([votes[0][t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])

    return (docs.mapInArrow(run, "term string, toxic long, clean long").groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps on lightly penalised likelihood."""
    design, weights = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * weights
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weights += np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(weights[0]), float(weights[1])


def _surprise(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Log-likelihood ratio of a term's split over the labels against the split of all documents."""
    def part(seen: Column, share: float) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / ((toxic + clean) * share))).otherwise(0.0)

    return part(toxic, n_toxic / (n_toxic + n_clean)) + part(clean, n_clean / (n_toxic + n_clean))


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_docs: int = 20_000, least_surprise: float = 30.0,
                  most_entries: int = 5_000) -> Lexicon:
    """Learn from ``labels`` (``doc_id, toxic``) and the texts of ``docs``.

    At most ``most_docs`` labelled documents are used, picked by a hash of their id; equal texts count once.  An entry is a
    word, or the start of words, that is clearly more frequent in toxic documents than in clean ones: by three times at
    least, and too often for chance (a log-likelihood ratio of ``least_surprise``).  Entries are taken in the order of that
    ratio, and one that starts another, or goes on from it, is left out.  A phrase around an entry that is less frequent in
    toxic documents than in clean ones becomes an exception.  Without labels of both kinds the lexicon is empty and
    scores are the share of toxic labels, or 0.
    """
    ready(docs.sparkSession)
    marked = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    picked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)
    sample = stored(id_and_text(docs).join(picked, "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled")
    count = sample.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("clean")).first()
    if not count.toxic or not count.clean:
        return Lexicon({}, slope=0.0, offset=30.0 if count.toxic else -30.0)

    odds, toxic, clean = count.toxic / count.clean, F.col("toxic"), F.col("clean")
    surprise = _surprise(toxic, clean, count.toxic, count.clean)
    terms = (_votes(sample, _starts_of_words).where((toxic >= 3 * odds * clean) & (surprise >= least_surprise))
             .orderBy(surprise.desc(), F.length("term"), "term").limit(most_entries).collect())
    weights: dict[str, float] = {}
    known: set[str] = set()  # the entries and all that they start with
    for row in terms:
        if row.term not in known and not any(row.term[:n] in weights for n in range(2, len(row.term))):
            weights[row.term] = math.log((row.toxic + 0.5) / (row.clean + 0.5) / odds)
            known.update(row.term[:n] for n in range(2, len(row.term) + 1))
    lexicon = Lexicon(weights)
    around = _votes(sample, lambda t: _phrases_around_hits(t, per_worker("lexicon", tuple(weights), lexicon.automaton)))
    lexicon.exceptions = [r.term for r in around.where((clean >= 5) & (toxic < odds * clean))
                          .orderBy(F.desc("clean"), "term").limit(most_entries).collect()]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [evidence(t.as_py(), automaton) for t in batch.column("text")]
            yield pa.record_batch([pa.array(found, pa.float64()), batch.column("toxic")], names=["found", "toxic"])

    rows = sample.mapInArrow(weigh, "found double, toxic int").toPandas()
    lexicon.slope, lexicon.offset = _logistic(rows.found.to_numpy(), rows.toxic.to_numpy())
    return lexicon


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` per document, from 0 to 1; a null or empty text scores as one without hits."""
    ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([evidence(t.as_py(), automaton) for t in batch.column("text")], np.float64)
            scores = 1 / (1 + np.exp(-np.clip(lexicon.slope * found + lexicon.offset, -30, 30)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")
