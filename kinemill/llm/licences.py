"""Detect licence notices in each paragraph with a trained classifier.

A multinomial logistic regression scores hashed unigrams and bigrams one sentence or sliding window
at a time, so a long paragraph can't dilute its notice. Families are learned from their names
inserted into many templates. An `unknown` class is learned from mentions, hard negatives and a
bounded sample of the corpus. Its log-odds are calibrated with Platt scaling (Platt, 1999) on
templates held out from an initial fit.

Flagged windows are matched against the templates of all families. A notice is *confirmed* if the
text contains one of a family's names or most of one of its clauses, the classifier predicts the
same family from the context, and the match is not negated. A licence that is only cited by the full
text of another is not confirmed. A paragraph may contain several notices, and they may span lines.

Documents have `doc_id` and `text` columns. Edge cases:

- A null or empty text has no notices. Long texts are classified in full, without truncation.
- Ties go to `unknown`, then to the family listed first. Duplicate rows get identical results.
- Empty input returns no rows, and extra columns are ignored regardless of their names.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinemill.llm import licence_wordings as wordings
from kinemill.llm import texts
from kinemill.llm.fitting import Adam, sample_excerpts, softmax, sum_by_index
from kinemill.llm.licence_matching import (
    HASH_MULTIPLIER,
    TemplateMatch,
    Phrase,
    TokenizedTexts,
    TemplateMatcher,
    hash_phrases,
    read,
)
from kinemill.llm.licence_templates import FAMILIES, LicenceFamily

UNKNOWN = "unknown"

# Stride, in words, of the sliding windows over a long sentence. Windows are twice this long.
_WINDOW_STRIDE = 12
# Windows with at least this probability of `unknown` skip template matching.
_UNKNOWN_THRESHOLD = 0.9
_WORDS_BEFORE, _WORDS_AFTER = 10, 5
# Every nth template is held out from the initial fit.
_HOLDOUT_INTERVAL = 4
_WORD_DROPOUT_RATE = 0.1
_MIN_OCCURRENCES = 6
_BATCH_SIZE = 768
_LEARNING_RATE, _WEIGHT_DECAY = 0.3, 2e-5
_NOTICES_SCHEMA = (
    "array<struct<paragraph: long, family: string, probability: double, similarity: double,"
    " confirmed: boolean>>"
)


@dataclass(frozen=True)
class LicenceTrainingConfig:
    """Size limits for the background corpus sample, and training hyperparameters."""

    background_docs: int = 1000
    excerpt_characters: int = 2000
    examples_per_family: int = 300
    steps: int = 150
    seed: int = 42


class _Example(NamedTuple):
    words: Phrase
    label: int
    is_held_out: bool


class _Candidate(NamedTuple):
    """A candidate notice and the context words used to classify it."""

    match: TemplateMatch
    context: Phrase
    is_denied: bool = False


class LicenceClassifier:
    """A word n-gram classifier over `unknown` and the licence families, with template matching."""

    def __init__(self, families: Mapping[str, LicenceFamily] = FAMILIES) -> None:
        self.classes = [UNKNOWN, *families]
        self._families = list(families.values())
        self._matcher = TemplateMatcher(families)
        # Vocabulary of n-gram hashes, one per row of `weights`.
        self.grams = pa.array([], pa.uint64())
        self.weights = np.zeros((0, len(self.classes)), np.float32)
        self.bias = np.zeros(len(self.classes), np.float32)
        # Platt scaling slope and intercept for the log-odds of `unknown`.
        self.calibration = np.array([1.0, 0.0])

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, LicenceFamily] = FAMILIES,
        config: LicenceTrainingConfig = LicenceTrainingConfig(),
    ) -> Self:
        """Train and calibrate a model on synthetic examples and a bounded sample of `docs`."""
        model = cls(families)
        sample_limits = (config.background_docs, config.excerpt_characters)
        model.learn(sample_excerpts(docs, *sample_limits, config.seed), config)
        return model

    def learn(
        self, excerpts: pa.LargeStringArray, config: LicenceTrainingConfig
    ) -> None:
        """Fit the weights and calibration, using `excerpts` as background text."""
        rng = random.Random(config.seed)
        examples = list(self._examples(read(excerpts), config.examples_per_family, rng))
        rng.shuffle(examples)
        self._train(
            [example for example in examples if not example.is_held_out], config.steps
        )
        self._calibrate([example for example in examples if example.is_held_out])
        self._train(examples, config.steps)

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return class probabilities for each paragraph's window least likely to be `unknown`.

        Intended for small inputs.
        """
        results = []
        for paragraph in paragraphs:
            tokens = read(pa.array([paragraph], pa.large_string()))
            windows = (
                _sliding_windows(tokens) if len(tokens.words) else np.zeros((2, 1), int)
            )
            probs = self._chances(tokens.words, *windows)
            results.append(probs[probs[:, 0].argmin()])
        return np.array(results)

    def notices(self, text: Column | str, min_similarity: float = 0.75) -> Column:
        """Return a column of notices, each with the zero-based line on which its match starts."""
        return texts.map_texts(
            text, lambda batch: self.find(batch, min_similarity), _NOTICES_SCHEMA
        )

    def find(
        self, batch: pa.LargeStringArray, min_similarity: float = 0.75
    ) -> pa.ListArray:
        """Find the notices in each text of an Arrow array. See `notices`."""
        tokens = read(batch)
        candidates = list(self._candidates(tokens, min_similarity))
        probs = self._chances(*_flatten_phrases([c.context for c in candidates]))
        fields = np.reshape([(*c.match, c.is_denied) for c in candidates], (-1, 6))
        starts, _, labels, _, is_signature, is_denied = fields.T.astype(int)
        similarity = np.ascontiguousarray(fields[:, 3])
        text_ids = np.searchsorted(tokens.text_bounds, starts, side="right") - 1

        confirmed = (
            (similarity > 0) & (probs.argmax(axis=1) == labels) & (is_denied == 0)
        )
        has_full_text = np.zeros((len(batch), len(self.classes)), bool)
        np.logical_or.at(
            has_full_text, (text_ids, labels), confirmed & (is_signature > 0)
        )
        cites = [
            [name in family.cites for name in self.classes] for family in self._families
        ]
        only_cited = has_full_text[:, 1:] @ np.array(cites) & ~has_full_text
        line_ids = np.searchsorted(tokens.line_starts, starts, side="right")
        notices = texts.to_struct_array(
            paragraph=line_ids - tokens.lines_before[text_ids],
            family=pa.array(self.classes).take(labels),
            probability=probs[np.arange(len(labels)), labels].astype(float),
            similarity=similarity,
            confirmed=confirmed & ~only_cited[text_ids, labels],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_ids, np.arange(len(batch) + 1)), notices
        )

    def _candidates(
        self, tokens: TokenizedTexts, min_similarity: float
    ) -> Iterator[_Candidate]:
        """Yield template matches around flagged windows.

        If no template matches, fall back to the best window, provided it is classified as a licence
        and contains a cue word.
        """
        starts, ends = _sliding_windows(tokens)
        probs = self._chances(tokens.words, starts, ends)
        flagged = np.flatnonzero(probs[:, 0] < _UNKNOWN_THRESHOLD)
        sentence_ids = (
            np.searchsorted(tokens.sentence_bounds, starts[flagged], side="right") - 1
        )
        span_starts = np.maximum(
            starts[flagged] - _WINDOW_STRIDE, tokens.sentence_bounds[sentence_ids]
        )
        span_ends = np.minimum(
            ends[flagged] + _WINDOW_STRIDE, tokens.sentence_bounds[sentence_ids + 1]
        )
        run_starts = np.flatnonzero(span_starts >= np.append(0, span_ends[:-1]))
        for run in map(slice, run_starts, [*run_starts[1:], len(flagged)]):
            candidates = list(
                self._compare(
                    tokens, span_starts[run][0], span_ends[run][-1], min_similarity
                )
            )
            window = min(flagged[run], key=lambda i: probs[i, 0])
            if not candidates and (label := probs[window].argmax()):
                words = tuple(tokens.words[starts[window] : ends[window]].tolist())
                if not self._matcher.cues.isdisjoint(words):
                    yield _Candidate(
                        TemplateMatch(starts[window], ends[window], label, 0.0), words
                    )
            yield from candidates

    def _compare(
        self,
        tokens: TokenizedTexts,
        span_start: int,
        span_end: int,
        min_similarity: float,
    ) -> Iterator[_Candidate]:
        """Yield a candidate per match in a span. Its context excludes other families' matches."""
        words = tuple(tokens.words[span_start:span_end].tolist())
        matches = self._matcher.matches(words, min_similarity)
        label_by_pos = {
            pos: match.label
            for match in matches
            for pos in range(match.start, match.end)
        }
        pauses = (
            tokens.pauses[
                slice(*np.searchsorted(tokens.pauses, [span_start, span_end]))
            ]
            - span_start
        )
        pauses = np.array([0, *pauses, len(words)])
        for match in matches:
            start, end, label, *_ = match
            window = range(
                max(start - _WORDS_BEFORE, 0), min(end + _WORDS_AFTER, len(words))
            )
            context = tuple(
                words[pos] for pos in window if label_by_pos.get(pos, label) == label
            )
            before = words[
                max(
                    pauses[pauses.searchsorted(start, "right") - 1], window.start
                ) : start
            ]
            after = words[
                end : min(pauses[pauses.searchsorted(end)], end + _WINDOW_STRIDE)
            ]
            absolute_match = match._replace(
                start=span_start + start, end=span_start + end
            )
            yield _Candidate(
                absolute_match, context, self._matcher.is_denied(before, after)
            )

    def _chances(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        logits = self._scores(*self._features(words, starts, ends))
        (slope, intercept), log_odds = self.calibration, _unknown_log_odds(logits)
        logits[:, 0] += (slope - 1) * log_odds + intercept
        return softmax(logits, axis=1)

    def _features(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct in-vocabulary n-gram indices of each span, and their bounds."""
        vocab_ids = (
            pc.index_in(_hash_ngrams(words), self.grams).fill_null(-1).to_numpy()
        )
        in_vocab = np.flatnonzero(vocab_ids >= 0)
        lower, upper = np.searchsorted(
            in_vocab, [2 * starts, np.maximum(2 * ends - 1, 2 * starts)]
        )
        bounds = texts.lengths_to_bounds(upper - lower)
        span_ids = texts.segment_ids(bounds)
        positions = in_vocab[np.arange(len(span_ids)) + (lower - bounds[:-1])[span_ids]]
        keys = np.sort(span_ids << 32 | vocab_ids[positions])
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return keys & 2**32 - 1, np.searchsorted(keys >> 32, np.arange(len(starts) + 1))

    def _scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return (
            texts.segment_sums(self.weights.take(features, axis=0), bounds) + self.bias
        )

    def _examples(
        self, corpus: TokenizedTexts, examples_per_family: int, rng: random.Random
    ) -> Iterator[_Example]:
        """Generate positive and negative examples from varied templates and background text."""
        windows = [
            slice(*span) for span in zip(*_sliding_windows(corpus), strict=True)
        ] or [slice(0)]
        bare = _parse_templates(["{}"] * _HOLDOUT_INTERVAL)
        versions = hash_phrases(wordings.VERSION_SUFFIXES)
        grants = _parse_templates(wordings.GRANT_TEMPLATES)
        mentions = _parse_templates(wordings.MENTION_TEMPLATES)
        homonyms = _parse_templates(wordings.HOMONYM_TEMPLATES)
        hard_negatives = _parse_templates(wordings.HARD_NEGATIVES)
        fields, (neutral,) = _parse_templates(wordings.FIELD_TEMPLATES), hash_phrases(
            [wordings.NEUTRAL_WORDS]
        )

        def sample_background() -> Phrase:
            if rng.random() < 0.5:
                return tuple(rng.choices(neutral, k=_WINDOW_STRIDE))
            words = tuple(corpus.words[rng.choice(windows)].tolist())
            matches = self._matcher.matches(words, 1)
            return (
                () if any(match.end - match.start > 1 for match in matches) else words
            )

        def apply_dropout(words: Phrase) -> Phrase:
            return tuple(
                0 if rng.random() < _WORD_DROPOUT_RATE else word for word in words
            )

        def make_example(templates: list, phrase: Phrase, label: int) -> _Example:
            before, after, is_held_out = rng.choice(templates)
            context = (
                sample_background()[: rng.randrange(_WINDOW_STRIDE)]
                if rng.random() < 0.6
                else ()
            )
            split = rng.randint(0, len(context))
            # Skip dropout for negatives: a mention missing its key word would look like a notice.
            rendered = (
                apply_dropout(before) + phrase + apply_dropout(after)
                if label
                else before + phrase + after
            )
            return _Example(
                context[:split] + rendered + context[split:], label, is_held_out
            )

        for label, family in enumerate(self._families, 1):
            names = hash_phrases(family.names)
            short_names = hash_phrases(family.short_names)
            clauses = hash_phrases(family.clauses + family.signatures)
            # (templates, phrases to insert, target label, fraction of `examples_per_family`)
            example_specs = [
                (grants, names, label, 0.7),
                (bare, names, label, 0.6),
                (grants, short_names, label, 0.5),
                (fields, short_names or names, label, 0.15),
                (bare, clauses, label, 0.2),
                (mentions, names, 0, 0.15),
                (homonyms + 3 * bare, short_names, 0, 0.3),
                (grants, [(0,)], 0, 0.05),
                (hard_negatives, [()], 0, 0.15),
                (
                    bare,
                    [sample_background() for _ in range(examples_per_family)],
                    0,
                    1.0,
                ),
            ]
            for templates, phrases, target, fraction in example_specs:
                suffixes = versions if templates is grants or phrases is names else [()]
                for _ in range(round(fraction * examples_per_family) if phrases else 0):
                    yield make_example(
                        templates, rng.choice(phrases) + rng.choice(suffixes), target
                    )

    def _design(
        self, examples: list[_Example]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        targets = np.eye(len(self.classes), dtype=np.float32)[
            [example.label for example in examples]
        ]
        return (
            *self._features(*_flatten_phrases([example.words for example in examples])),
            targets,
        )

    def _train(self, examples: list[_Example], steps: int) -> None:
        """Rebuild the vocabulary from frequent n-grams and train the weights from scratch."""
        words, *_ = _flatten_phrases([(*example.words, 0) for example in examples])
        ngrams, counts = np.unique(_hash_ngrams(words), return_counts=True)
        self.grams = pa.array(ngrams[(counts >= _MIN_OCCURRENCES) & (ngrams != 0)])
        self.weights = np.zeros((len(self.grams), len(self.classes)), np.float32)
        self.bias = np.zeros_like(self.bias)
        num_batches = -(-len(examples) // _BATCH_SIZE)
        batches = [self._design(examples[i::num_batches]) for i in range(num_batches)]
        optimizer = Adam([self.weights, self.bias])
        for step in range(steps):
            features, bounds, targets = batches[step % num_batches]
            errors = (softmax(self._scores(features, bounds), axis=1) - targets) / len(
                targets
            )
            gradient = sum_by_index(
                features, errors[texts.segment_ids(bounds)], len(self.weights)
            )
            gradients = gradient + _WEIGHT_DECAY * self.weights, errors.sum(axis=0)
            optimizer.step(gradients, _LEARNING_RATE * (1 - step / steps))

    def _calibrate(self, examples: list[_Example]) -> None:
        features, bounds, targets = self._design(examples)
        log_odds = _unknown_log_odds(self._scores(features, bounds))
        inputs = np.stack([log_odds, np.ones(len(log_odds))])
        optimizer = Adam([self.calibration])
        for _ in range(200):
            errors = 0.5 + 0.5 * np.tanh(self.calibration @ inputs / 2) - targets[:, 0]
            optimizer.step([inputs @ errors], 0.02)


def scan_licences(docs: DataFrame, model: LicenceClassifier) -> DataFrame:
    """Return each document's `doc_id`, sorted confirmed `licences` and all detected `notices`."""
    confirmed = F.expr(
        "array_sort(array_distinct(filter(notices, n -> n.confirmed).family))"
    )
    notices_df = docs.select("doc_id", model.notices("text").alias("notices"))
    return notices_df.select("doc_id", confirmed.alias("licences"), "notices")


def _unknown_log_odds(logits: np.ndarray) -> np.ndarray:
    """Return the log-odds of `unknown` (class 0) against all other classes combined."""
    max_logit = logits[:, 1:].max(axis=1)
    return (
        logits[:, 0]
        - max_logit
        - np.log(np.exp(logits[:, 1:] - max_logit[:, None]).sum(axis=1))
    )


def _sliding_windows(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of sliding windows that cover every sentence."""
    sentences = tokens.sentence_bounds
    bounds = texts.lengths_to_bounds(
        np.maximum((np.diff(sentences) - 1) // _WINDOW_STRIDE, 1)
    )
    sentence_ids = texts.segment_ids(bounds)
    starts = sentences[sentence_ids] + _WINDOW_STRIDE * (
        np.arange(len(sentence_ids)) - bounds[sentence_ids]
    )
    return starts, np.minimum(starts + 2 * _WINDOW_STRIDE, sentences[sentence_ids + 1])


def _hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Return interleaved unigram and bigram hashes. 0 marks an out-of-vocabulary word."""
    ngrams = np.zeros(2 * len(words), np.uint64)
    ngrams[::2] = words
    ngrams[1:-1:2] = (words[:-1] * HASH_MULTIPLIER + words[1:]) * (
        (words[:-1] > 0) & (words[1:] > 0)
    )
    return ngrams


def _flatten_phrases(
    phrases: list[Phrase],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated words of all phrases, and each phrase's start and end offsets."""
    bounds = texts.lengths_to_bounds([len(phrase) for phrase in phrases])
    return np.fromiter(chain.from_iterable(phrases), np.uint64), bounds[:-1], bounds[1:]


def _parse_templates(templates: list[str]) -> list[tuple[Phrase, Phrase, bool]]:
    """Return the hashed words before and after each template's `{}`, and its holdout flag."""
    before, _, after = zip(
        *(template.partition("{}") for template in templates), strict=True
    )
    held_out = (i % _HOLDOUT_INTERVAL == 0 for i in range(len(templates)))
    return list(zip(hash_phrases(before), hash_phrases(after), held_out, strict=True))
