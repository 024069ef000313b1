"""Tokenize texts into hashed words and sentences, and match them against licence templates."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinemill.llm import texts
from kinemill.llm.licence_templates import LicenceFamily
from kinemill.llm.licence_wordings import (
    CUE_WORDS,
    NEGATIONS,
    RETRACTIONS,
    CONTRAST_WORDS,
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte classes: 0 is a separator, 1 a letter and 2 a digit.
_BYTE_CLASS = texts.build_byte_mask(texts.ALPHANUMERIC).astype(
    np.uint8
) + texts.build_byte_mask(b"0123456789")
_IS_STOP = texts.build_byte_mask(b".!?")
_IS_PAUSE = texts.build_byte_mask(b",;")
_IS_SPACE = texts.build_byte_mask(texts.WHITESPACE)
_HASH_POWERS = np.cumprod(np.full(64, HASH_MULTIPLIER))
_CANONICAL_SPELLINGS = {
    **dict.fromkeys(["licence", "licences", "licenses"], "license"),
    **{"licenced": "licensed", "unauthorised": "unauthorized"},
    **{f"{name}v": name for name in ("gpl", "lgpl", "agpl", "mpl", "epl", "gfdl")},
}
# Maximum length of a fuzzy clause match, as a multiple of its template's length.
_MAX_SPAN_RATIO = 2
# Scope, in words, of a negation (forwards) and of a retraction (backwards).
_DENIAL_REACH, _RETRACTION_REACH = 10, 4
# A short name only matches if a licensing cue word occurs within this many words.
_MAX_CUE_DISTANCE = 6

Phrase = tuple[int, ...]


class TokenizedTexts(NamedTuple):
    """The hashed `words` of a batch of texts, with boundaries given as offsets into `words`."""

    words: np.ndarray
    text_bounds: np.ndarray
    sentence_bounds: np.ndarray
    # Offset of the first word after each comma or semicolon, and after each line feed.
    pauses: np.ndarray
    line_starts: np.ndarray
    # Number of line feeds in the batch before each text.
    lines_before: np.ndarray


class TemplateMatch(NamedTuple):
    """A word span that fully or partially matches a template of the family given by `label`."""

    start: int
    end: int
    label: int
    similarity: float
    is_signature: bool = False


def read(batch: pa.LargeStringArray) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters or digits. All numbers but 0 share one hash.

    Sentences continue across line feeds to allow for wrapped notices, but end at a line without
    words.
    """
    data, bounds = texts.unpack(pc.ascii_lower(batch))
    byte_classes = _BYTE_CLASS.take(data)
    # Treat Latin-1 and typographic punctuation and symbols as separators, by UTF-8 lead byte.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        byte_classes[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = 0
    words = texts.split_runs(data, bounds, byte_classes)
    vocabulary, word_ids = texts.distinct(words.values)

    stops = np.flatnonzero(_IS_STOP.take(data[:-1]))
    newlines = np.flatnonzero(data == ord("\n"))
    delimiters = (
        stops[_IS_SPACE[data[stops + 1]]],
        np.flatnonzero(_IS_PAUSE.take(data)),
        newlines,
    )
    sentences, pauses, lines = (
        np.searchsorted(words.starts, offsets) for offsets in delimiters
    )
    sentences = np.unique(
        np.concatenate([words.bounds, sentences, lines[1:][np.diff(lines) == 0]])
    )
    hashes = _hash_words(vocabulary.view(pa.large_string())).take(word_ids)
    return TokenizedTexts(
        hashes,
        words.bounds,
        sentences,
        pauses,
        lines,
        np.searchsorted(newlines, bounds),
    )


def hash_phrases(phrases: Iterable[str]) -> list[Phrase]:
    """Return the word hashes of each phrase. Intended for small inputs."""
    tokens = read(pa.array(phrases, pa.large_string()))
    words = tokens.words.tolist()
    return [tuple(words[start:end]) for start, end in pairwise(tokens.text_bounds)]


class TemplateMatcher:
    """Matches the templates of licence families, which are labelled from 1 in the order given."""

    def __init__(self, families: Mapping[str, LicenceFamily]) -> None:
        self._exact: dict[Phrase, tuple[int, bool]] = {}
        self._clauses: list[tuple[int, set[Phrase]]] = []
        self._short_names: set[Phrase] = set()
        for label, family in enumerate(families.values(), 1):
            self._short_names.update(hash_phrases(family.short_names))
            self._exact |= dict.fromkeys(
                hash_phrases(family.names + family.short_names), (label, False)
            )
            self._exact |= dict.fromkeys(hash_phrases(family.signatures), (label, True))
            self._clauses += [
                (label, set(pairwise(words))) for words in hash_phrases(family.clauses)
            ]
        self._lengths: dict[int, set[int]] = {}
        for phrase in self._exact:
            self._lengths.setdefault(phrase[0], set()).add(len(phrase))
        self._pairs = set().union(*(bigrams for _, bigrams in self._clauses))
        self._denials = hash_phrases(NEGATIONS)
        self._retractions = hash_phrases(RETRACTIONS)
        self._turns, self.cues = (
            {word for (word,) in hash_phrases(terms)}
            for terms in (CONTRAST_WORDS, CUE_WORDS)
        )

    def matches(self, words: Phrase, min_similarity: float) -> list[TemplateMatch]:
        """Return the non-overlapping template matches in `words`, sorted by position.

        Related families share most of their wording, so overlaps are resolved in favour of the
        match with the most matching words.
        """
        selected, covered = [], set()
        candidates = [*self._names_in(words), *self._clauses_in(words, min_similarity)]
        for _, match in sorted(
            candidates, key=lambda scored: (-scored[0], scored[1].start)
        ):
            if covered.isdisjoint(span := range(match.start, match.end)):
                selected.append(match)
                covered.update(span)
        return sorted(selected)

    def is_denied(self, before: Phrase, after: Phrase) -> bool:
        """Return whether a match's context, up to the nearest commas or semicolons, negates it."""
        before = before[-_DENIAL_REACH:]
        scope_start = max(
            (pos for pos, word in enumerate(before) if word in self._turns), default=0
        )
        is_retracted = _has_phrase_at(
            after, range(_RETRACTION_REACH + 1), self._retractions
        )
        return is_retracted or _has_phrase_at(
            before, range(scope_start, len(before)), self._denials
        )

    def _names_in(self, words: Phrase) -> Iterator[tuple[float, TemplateMatch]]:
        for start, word in enumerate(words):
            for length in self._lengths.get(word, ()):
                name = words[start : start + length]
                if len(name) < length or name not in self._exact:
                    continue
                context = words[
                    max(start - _MAX_CUE_DISTANCE, 0) : start
                    + length
                    + _MAX_CUE_DISTANCE
                ]
                if name not in self._short_names or not self.cues.isdisjoint(context):
                    label, is_signature = self._exact[name]
                    yield length, TemplateMatch(
                        start, start + length, label, 1.0, is_signature
                    )

    def _clauses_in(
        self, words: Phrase, min_similarity: float
    ) -> Iterator[tuple[float, TemplateMatch]]:
        """Yield scored matches for spans with at least `min_similarity` of a clause's bigrams."""
        positions = defaultdict(list)
        for pos, bigram in enumerate(pairwise(words)):
            if bigram in self._pairs:
                positions[bigram].append(pos)
        for label, bigrams in self._clauses if positions else ():
            if len(shared := bigrams & positions.keys()) < min_similarity * len(
                bigrams
            ):
                continue
            hits = sorted(
                (pos, bigram) for bigram in shared for pos in positions[bigram]
            )
            for i, (start, _) in enumerate(hits):
                window = hits[
                    i : bisect_left(hits, (start + _MAX_SPAN_RATIO * len(bigrams),))
                ]
                first_positions = {bigram: pos for pos, bigram in reversed(window)}
                if (
                    similarity := len(first_positions) / len(bigrams)
                ) >= min_similarity:
                    match = TemplateMatch(
                        start, max(first_positions.values()) + 2, label, similarity
                    )
                    yield similarity * (len(first_positions) + 1), match


def _has_phrase_at(words: Phrase, starts: range, phrases: list[Phrase]) -> bool:
    return any(
        words[pos : pos + len(phrase)] == phrase for phrase in phrases for pos in starts
    )


def _hash_words(words: pa.LargeStringArray) -> np.ndarray:
    canonical = pa.array(_CANONICAL_SPELLINGS.values(), words.type)
    words = pc.coalesce(
        canonical.take(pc.index_in(words, pa.array(_CANONICAL_SPELLINGS, words.type))),
        words,
    )
    is_number = pc.and_(pc.ascii_is_decimal(words), pc.not_equal(words, "0"))
    data, bounds = texts.unpack(
        pc.if_else(is_number, pa.scalar("1", words.type), words)
    )
    pos_in_word = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    sums = texts.segment_sums(
        data * _HASH_POWERS.take(pos_in_word, mode="wrap"), bounds
    )
    return sums ^ sums >> 32
