"""Detect license texts and notices in documents using the Dice coefficient of their word bigrams against templates.

A notice is usually a small part of a document or even of a sentence, so every span of words is a candidate. For
inputs with a and b bigrams, Dice cannot exceed 2 min(a, b) / (a + b). This bounds the template sizes worth comparing
with a span, how far a span is extended, and the minimum number of bigrams a text must share with a template.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldcast.llm.license_texts import TEMPLATES
from foldcast.llm.texts import apply_text_kernel

MATCHES_SCHEMA = (
    "licenses array<struct<license: string, dice: double, start: long, end: long>>"
)
MAX_TEMPLATE_WORDS = 2_000_000
NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
# UTF-8 bytes of the Latin-1 symbols (U+00A0 to U+00BF) and general punctuation such as quotes and dashes.
UNICODE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2\x80[\x80-\xbf]")
FLOAT_TOLERANCE = 1e-9


class LicenseMatch(NamedTuple):
    """A license match covering the normalised words from `start` (inclusive) to `end` (exclusive)."""

    license: str
    dice: float
    start: int
    end: int


class _BigramHits(NamedTuple):
    """Sorted positions of a template's bigrams in a text.

    In a span that starts at or before a hit's `surplus_from`, that hit exceeds the bigram's count in the template.
    """

    at: np.ndarray
    surplus_from: np.ndarray


def with_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.9,
) -> DataFrame:
    """Add ``licenses``, the matches of each full text against the (license, text) `templates`, ordered by position.

    When matches overlap, the one with the largest excess of shared over differing bigrams is kept; ties are broken
    by earliest start and then by license name. A null or empty text has no matches. Rows are scanned independently,
    regardless of ids or duplicates, and nothing is shuffled. An empty input gives an empty result.
    Memory use is linear in text length, since only the best span starting at each word is stored.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(
        LicenseScanner(templates, min_dice)
    )
    return apply_text_kernel(
        docs,
        lambda texts: [list(map(scanner.value.scan, texts.to_pylist()))],
        MATCHES_SCHEMA,
    )


def normalised_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into lowercase words without punctuation or comment markers, mapping "licence" to "license"."""
    if b"\xc2" in text or b"\xe2" in text:
        text = UNICODE_PUNCTUATION.sub(b" ", text)
    return text.translate(NORMALISATION_TABLE).replace(b"licenc", b"licens").split()


class LicenseScanner:
    """Match texts against size-sorted templates, using an inverted index from each bigram to its count per template."""

    def __init__(self, templates: Iterable[tuple[str, str]], min_dice: float):
        tokenized = sorted(
            ((name, normalised_words(text.encode())) for name, text in templates),
            key=lambda t: len(t[1]),
        )
        self._names = [name for name, _ in tokenized]
        self._sizes = [len(words) - 1 for _, words in tokenized]
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1.")
        if min(self._sizes, default=0) < 1 or sum(self._sizes) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Templates need two words each, and at most {MAX_TEMPLATE_WORDS} in all to be broadcast."
            )
        self._min_dice = min_dice
        self._size_ratio = min_dice / (2 - min_dice) - FLOAT_TOLERANCE
        postings = defaultdict(dict)
        for template_id, (_, words) in enumerate(tokenized):
            for bigram, count in Counter(pairwise(words)).items():
                postings[bigram][template_id] = count
        self._postings = dict(postings)

    def scan(self, text: bytes) -> list[LicenseMatch]:
        words = normalised_words(text)
        candidate_ids = self._possible_templates(words)
        if not candidate_ids:
            return []
        bigram_positions = defaultdict(list)
        for position, bigram in enumerate(pairwise(words)):
            if bigram in self._postings:
                bigram_positions[bigram].append(position)
        hits = {
            template_id: self._hits(template_id, bigram_positions)
            for template_id in candidate_ids
        }
        seeds = (
            (template_id, first_hit)
            for template_id, template_hits in hits.items()
            for first_hit in range(len(template_hits.at))
        )
        heap = list(
            filter(None, (self._best_run(hits, *seed, len(words)) for seed in seeds))
        )
        heapify(heap)
        covered, matches = bytearray(len(words)), []
        while heap:
            _, start, name, dice, end, template_id, first_hit = heappop(heap)
            overlap_start = covered.find(1, start, end)
            if overlap_start < 0:
                covered[start:end] = b"\x01" * (end - start)
                matches.append(LicenseMatch(name, dice, start, end))
            elif shorter_span := self._best_run(
                hits, template_id, first_hit, overlap_start
            ):
                heappush(heap, shorter_span)
        return sorted(matches, key=lambda match: match.start)

    def _possible_templates(self, words: list[bytes]) -> set[int]:
        """Return the ids of the templates that share enough bigrams with the full text for some span to match."""
        max_shared = Counter()
        for template_id, count in chain.from_iterable(
            self._postings[bigram].items()
            for bigram in self._postings.keys() & pairwise(words)
        ):
            max_shared[template_id] += count
        return {
            template_id
            for template_id, count in max_shared.items()
            if count >= self._size_ratio * self._sizes[template_id]
        }

    def _hits(
        self, template_id: int, bigram_positions: Mapping[tuple, list[int]]
    ) -> _BigramHits:
        positions, surplus_from = [], []
        for bigram, occurrences in bigram_positions.items():
            if count := self._postings[bigram].get(template_id):
                positions += occurrences
                surplus_from += ([-1] * count + occurrences)[: len(occurrences)]
        return _BigramHits(
            *np.array([positions, surplus_from])[:, np.argsort(positions)].copy()
        )

    def _best_run(
        self,
        hits: Mapping[int, _BigramHits],
        template_id: int,
        first_hit: int,
        end: int,
    ) -> tuple | None:
        """Return the best matching span from `first_hit` to a later hit within the first `end` words, or None.

        The result is a heap entry: (rank, start, license, dice, end, template_id, first_hit). A span that does not
        start and end on a hit is outranked by one of its own subspans, so it could never be selected.
        """
        (positions, surplus_from), size = hits[template_id], self._sizes[template_id]
        start = int(positions[first_hit])
        stop_hit = positions.searchsorted(
            min(ceil(start + size / self._size_ratio), end - 1)
        )
        if stop_hit - first_hit < size * self._size_ratio:
            return None
        shared = (surplus_from[first_hit:stop_hit] < start).cumsum()
        total = positions[first_hit:stop_hit] - start + 1 + size
        dice = 2 * shared / total
        rank = total - 3 * shared
        matching = np.flatnonzero(dice >= self._min_dice)
        if not len(matching):
            return None
        best = matching[np.lexsort((dice[matching], rank[matching]))[0]]
        last_position = int(positions[first_hit + best])
        return (
            int(rank[best]),
            start,
            self._names[template_id],
            float(dice[best]),
            last_position + 2,
            template_id,
            first_hit,
        )
