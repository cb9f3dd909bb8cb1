"""Extract abuse features from lexicon matches and their surrounding context.

A match inside quotation marks, or shortly after a word such as "called", counts as quoted: it
reports abuse. Any other match is a direct use, which is stronger evidence near a second-person
pronoun. Clustered uses carry more weight than isolated ones.
"""

import math
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from funnelmart.llm.lexicon import STEM_WILDCARD, Lexicon, Matcher

# Keep symbols between letters as part of the word, since they may be obfuscated letters.
WORD_PATTERN = r"\w+(?:[@$*!]\w+)*"
CONTEXT_WORDS = 5
CLUSTER_WORDS = 50

# Words that introduce reported speech, and second-person pronouns, in English, German, French and
# Spanish.
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called calling quoted shouted word words term slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú usted eres".split()
)

_WORD_RE = re.compile(WORD_PATTERN)
_QUOTATION_RE = re.compile(
    r'(?m)"[^"\n]{1,300}"|[“„][^“”\n]{1,300}[“”]|«[^»\n]{1,300}»|^>.*'
)
_LETTERS_PER_CONFIDENT_EDIT = 7
_TOKEN_CACHE_SIZE = 500_000


class Evidence(NamedTuple):
    """Match counts for one text, with direct uses split into three confidence levels.

    ``sure`` counts exact terms and fuzzy matches too long or too unusual to be accidental.
    ``stemmed`` counts prefix matches on a stem. ``doubtful`` counts all other fuzzy matches.
    """

    sure: float
    stemmed: float
    doubtful: float
    addressed: float
    densest_cluster: float
    quoted: float
    length: float

    def features(self) -> list[float]:
        """Return the feature vector: a bias term followed by ``log1p`` of each count."""
        return [1.0, *map(math.log1p, self)]


class EvidenceExtractor:
    """Extracts evidence from full texts, caching tokens that have no lexicon match."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._match = Matcher(lexicon).match
        self._harmless: set[str] = set()

    def evidence(self, text: str | None) -> Evidence:
        """Return the counts for one text; all are 0 for null or empty text."""
        text = (text or "").lower()
        tokens = text.split()
        if not self._has_hit(tokens):
            return Evidence(0, 0, 0, 0, 0, 0, len(tokens))

        word_matches = list(_WORD_RE.finditer(text))
        words = [word[0] for word in word_matches]
        lexicon_matches = {
            word: self._match(word) for word in set(words) - self._harmless
        }
        quotation_bounds = [
            bound for quote in _QUOTATION_RE.finditer(text) for bound in quote.span()
        ]
        positions = []
        weights = []
        stemmed = 0
        addressed = 0
        quoted = 0
        for position, word in enumerate(words):
            if not (match := lexicon_matches.get(word)):
                continue
            before = words[max(position - CONTEXT_WORDS, 0) : position]
            after = words[position + 1 : position + 1 + CONTEXT_WORDS]
            in_quotes = (
                bisect_right(quotation_bounds, word_matches[position].start()) % 2
            )
            if in_quotes or not REPORTED_SPEECH_WORDS.isdisjoint(before):
                quoted += 1
                continue
            is_confident = (
                len(match.term) >= _LETTERS_PER_CONFIDENT_EDIT * match.edits
                or not word.isalpha()
            )
            is_stem = match.term.endswith(STEM_WILDCARD)
            positions.append(position)
            weights.append(1.0 if is_confident and not is_stem else 0.5)
            stemmed += is_stem
            addressed += not SECOND_PERSON_WORDS.isdisjoint(before + after)

        confident = weights.count(1.0)
        max_cluster_weight = _densest_cluster(positions, weights)
        uncertain = len(weights) - confident - stemmed
        return Evidence(
            confident,
            stemmed,
            uncertain,
            addressed,
            max_cluster_weight,
            quoted,
            len(tokens),
        )

    def _has_hit(self, tokens: list[str]) -> bool:
        if len(self._harmless) > _TOKEN_CACHE_SIZE:
            self._harmless.clear()
        uncached = set(tokens) - self._harmless
        hits = {
            token
            for token in uncached
            if any(map(self._match, _WORD_RE.findall(token)))
        }
        self._harmless |= uncached - hits
        return bool(hits)


def _densest_cluster(positions: list[int], weights: list[float]) -> float:
    prefix_sums = [0.0, *accumulate(weights)]
    ends = (bisect_left(positions, position + CLUSTER_WORDS) for position in positions)
    return max(
        (prefix_sums[end] - prefix_sums[start] for start, end in enumerate(ends)),
        default=0.0,
    )
