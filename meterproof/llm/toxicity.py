"""Toxicity scoring with a weighted lexicon, matched against normalized text by Aho-Corasick."""

import math
from bisect import bisect_right
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.llm.corpus import text_or_empty
from meterproof.llm.folding import TextNormalizer

THRESHOLD = 0.5
PADDING_WORDS = 20
UNIT_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus allowlisted phrases inside which term matches are ignored.

    A term is a word or a phrase, and matches whole words. A trailing ``*`` makes it a prefix
    match. ``bias`` is the log-odds of toxicity for a text with no matches.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    bias: float = -3.0


class Hit(NamedTuple):
    """The span of a match in normalized text, from the preceding space to its last character."""

    start: int
    end: int
    term: str | None


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass over a text.

    If several terms normalize to the same string, the one with the highest weight is used.
    """

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        terms = [
            (term, term) for term in sorted(lexicon.weights, key=lexicon.weights.get)
        ]
        for phrase, term in terms + [(phrase, None) for phrase in lexicon.exceptions]:
            key = (
                self.fold(phrase).rstrip()
                if phrase.endswith("*")
                else self.fold(phrase)
            )
            if key.strip():
                self._automaton.add_word(key, (len(key), term))
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> list[Hit]:
        """Return the term matches that are not contained in an exception phrase."""
        matches = self._automaton.iter(normalized) if len(self._automaton) else ()
        all_hits = [Hit(end - length + 1, end, term) for end, (length, term) in matches]
        exception_spans = sorted(hit[:2] for hit in all_hits if hit.term is None)
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return [
            hit
            for hit in all_hits
            if max_ends[bisect_right(starts, hit.start)] < hit.end
        ]

    def score(self, text: str) -> float:
        normalized = self.fold(text)
        weight = sum(self.lexicon.weights[hit.term] for hit in self.hits(normalized))
        return (
            1 + math.tanh((self.lexicon.bias + weight * length_scale(normalized)) / 2)
        ) / 2


def length_scale(normalized: str) -> float:
    """Return the hit weight multiplier: 1 at 80 words, decaying with the square root of length."""
    return math.sqrt(UNIT_WORDS / (normalized.count(" ") - 1 + PADDING_WORDS))


def toxicity(lexicon: Lexicon) -> Column:
    """Score the ``text`` column from 0 to 1. Null or empty text is scored on the bias alone."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.score(text.as_py()) for text in texts], pa.float64()
            )

    return score(text_or_empty())


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row of ``docs``, based only on its full text.

    ``predicted`` is 1 at or above the threshold. Rows with a null or duplicate ``doc_id`` are
    scored like any others. Other columns are ignored, and empty input gives an empty result.
    """
    scored = docs.select("doc_id", toxicity(lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold, with all their columns."""
    return docs.filter(toxicity(lexicon) < threshold)
