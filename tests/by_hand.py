"""Simple, unoptimised reference implementations used to verify the library's results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from statistics import fmean

import regex


@dataclass(frozen=True)
class ReferenceCleaner:
    """Token-by-token reference implementation of the text cleaning rules."""

    stop_words: Sequence[tuple[str]]
    lemmas: Sequence[tuple[str, str]]
    lexicon: Sequence[tuple[str, int]]

    def words(self, text: str | None) -> list[str]:
        words = []
        for raw_token in regex.split(r"\p{White_Space}+", text or ""):
            token = regex.sub(r"\A[^\pL\p{Nd}]+|[^\pL\p{Nd}]+\Z", "", raw_token)
            if not 2 <= len(token) <= 12 or self._is_stop_word(token.lower()):
                continue
            lemma = self._lemma(token.lower())
            if not self._is_stop_word(lemma):
                words.append(regex.sub(r"\PL", "", lemma))
        return [word for word in words if word]

    def terms(self, text: str | None) -> list[str]:
        long_words = [
            word for word in self.words(text) if len(word) >= 3 and word != "the"
        ]
        return [
            term
            for term in map(self._lemma, long_words)
            if not self._is_stop_word(term)
        ]

    def sentiment(self, text: str | None) -> str:
        score = sum(dict(self.lexicon).get(word, 0) for word in self.words(text))
        return "positive" if score > 0 else "negative" if score < 0 else "neutral"

    def _lemma(self, word: str) -> str:
        return min((lemma for form, lemma in self.lemmas if form == word), default=word)

    def _is_stop_word(self, word: str) -> bool:
        return (word,) in self.stop_words


def roc_area(
    positive_scores: Sequence[float], negative_scores: Sequence[float]
) -> float:
    return fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )


def coherence(top_terms: Sequence[str], documents: Sequence[Sequence[str]]) -> float:
    postings = [
        {n for n, doc_terms in enumerate(documents) if term in doc_terms}
        for term in top_terms
    ]
    n = len(documents)
    pairs = combinations(postings, 2)
    return fmean(math.log((len(a & b) / n + 1e-12) / (len(b) / n)) for b, a in pairs)
