"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a lower-cased run of letters and combining marks. Its features are prefixes, suffixes,
character n-grams, and membership in each language's lexicon. Labels are document-level, so
transitions are learned from synthetic code-switched sequences spliced from the documents.
Forward-backward gives each word a marginal probability per language. The predicted language has
the highest mean marginal, and that mean (the expected fraction of words) is the score.

Documents need `doc_id` and `text`, plus `lang` for training. Edge cases:

- Null texts and texts without letters are `und` with score 0. With no usable training data, every
  text is `und`, and the filter raises an error instead of dropping all texts with letters.
- Long texts are labelled in full, in bounded memory. Ties go to the language that sorts first.
- Every labelled language is learned; exceeding `max_languages` raises an error. Rows with a null
  `lang` are excluded from training. Duplicate rows get identical results.
- Empty input gives empty output, and extra columns never conflict, whatever their names.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinemill.errors import NotEnoughDataError
from kinemill.llm import characters, crf, texts
from kinemill.llm.fitting import Adam, random_excerpt, sample_prefilter
from kinemill.llm.tables import restore_column_names, alias_to_internal_names

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3)
_MAX_AFFIX_LENGTH = 4
_LEXICON_SIZE = 500
_FEATURE_BITS = 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum number of (word, language) cells labelled per chunk.
_MAX_CELLS_PER_CHUNK = 2**21

_SEQUENCES_PER_STEP = 96
# Scale the batch size with the number of languages so that each is sampled often enough.
_SEQUENCES_PER_LANGUAGE = 1.5
_MAX_SPANS_PER_SEQUENCE = 3
_MAX_SPAN_WORDS = 24
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Limits on the training sample size and the number of training steps.

    The sample takes one excerpt each from up to `docs_per_language` documents per language.
    If that would exceed `total_docs`, the budget is split evenly, with at least one per language.
    The model uses about 0.5 MB per language, so `max_languages` bounds its size.
    """

    docs_per_language: int = 500
    excerpt_characters: int = 1000
    total_docs: int = 32_000
    steps: int = 120
    seed: int = 42
    max_languages: int = 256


class LanguageModel:
    """A linear-chain CRF with feature weights and transition weights for `languages`."""

    def __init__(
        self, lexicons: dict[str, list[bytes]], char_classes: np.ndarray
    ) -> None:
        self.languages = list(lexicons)
        self._classes = char_classes
        self._lexicon = pa.array(
            sorted(set().union(*lexicons.values())), pa.large_binary()
        )
        # The last row represents out-of-vocabulary words.
        self._listed_in = np.zeros((len(self._lexicon) + 1, len(lexicons)), np.float32)
        for column, words in zip(self._listed_in.T, lexicons.values(), strict=True):
            column[:-1] = pc.is_in(self._lexicon, pa.array(words, pa.large_binary()))
        self._spelling = np.zeros((len(lexicons), 2**_FEATURE_BITS), np.float32)
        self._listing = np.zeros((len(lexicons), len(lexicons)), np.float32)
        self.transitions = np.zeros_like(self._listing)

    @classmethod
    def fit(
        cls, docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
    ) -> Self:
        """Maximize the conditional likelihood on a bounded sample of the labelled documents."""
        char_classes = characters.build_char_class_table()
        examples = _group_words_by_language(
            _sample_training_data(docs, config), char_classes
        )
        model = cls(
            {lang: _most_common_words(excerpts) for lang, excerpts in examples.items()},
            char_classes,
        )
        optimizer = Adam([*model._spelling, model._listing, model.transitions])
        rng = np.random.default_rng(config.seed)
        for _ in range(config.steps if examples else 0):
            batch = _build_code_switched_batch(list(examples.values()), rng)
            optimizer.step(model._gradients(*batch), _LEARNING_RATE)
        return model

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the predicted `lang` and its `score` from 0 to 1."""
        lang_codes = pa.array([UNDETERMINED, *self.languages])

        def identify_chunk(chunk: pa.LargeStringArray) -> pa.StructArray:
            words = _tokenize(chunk, self._classes)
            sums = np.zeros((len(chunk), len(self.languages)))
            for word_slice, marginals in self._label(words):
                bounds = (
                    words.bounds.clip(word_slice.start, word_slice.stop)
                    - word_slice.start
                )
                sums += texts.segment_sums(marginals.T.astype(float), bounds)
            scores = np.pad(
                sums / np.maximum(np.diff(words.bounds), 1)[:, None], [(0, 0), (1, 0)]
            )
            # Round off floating-point noise that depends on which texts share the chunk.
            scores = scores.round(4)
            return texts.to_struct_array(
                lang=lang_codes.take(scores.argmax(axis=1)), score=scores.max(axis=1)
            )

        return texts.map_texts(text, identify_chunk, "lang string, score double")

    def segments(self, text: Column | str) -> Column:
        """Return monolingual spans as `lang` and character offsets `start` and `end` (exclusive)."""
        lang_codes = pa.array([UNDETERMINED, *self.languages])

        def segment_chunk(chunk: pa.LargeStringArray) -> pa.ListArray:
            words = _tokenize(chunk, self._classes)
            labels = np.zeros(len(words.values), int)
            for word_slice, marginals in self._label(words):
                labels[word_slice] = marginals.argmax(axis=0) + 1
            span_bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.bounds)
            text_starts = texts.lengths_to_bounds(pc.utf8_length(chunk).to_numpy())
            starts = words.starts - text_starts[texts.segment_ids(words.bounds)]
            ends = (
                starts + pc.utf8_length(words.values.cast(pa.large_string())).to_numpy()
            )
            first = span_bounds[:-1]
            last = span_bounds[1:] - 1
            spans = texts.to_struct_array(
                lang=lang_codes.take(labels[first]), start=starts[first], end=ends[last]
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(span_bounds, words.bounds), spans
            )

        return texts.map_texts(
            text, segment_chunk, "array<struct<lang: string, start: long, end: long>>"
        )

    def word_scores(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return the emission log-potential of each language for each lower-case word."""
        return self._scores(*self._features(words))

    def _label(self, words: texts.Tokens) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of `words` with each word's marginal probability per language."""

        def compute_emissions(word_slice: slice) -> np.ndarray:
            unique_words, inverse = texts.distinct(words.values[word_slice])
            return crf.compute_potentials(self.word_scores(unique_words)).take(
                inverse, axis=1
            )

        if self.languages:
            transitions = np.exp(self.transitions)
            chunk_size = _MAX_CELLS_PER_CHUNK // len(self.languages)
            chunks = crf.chunked_forward_backward(
                compute_emissions,
                len(words.values),
                transitions,
                words.bounds,
                chunk_size,
            )
            yield from (
                (word_slice, messages.marginals()) for word_slice, messages in chunks
            )

    def _features(
        self, words: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return paired word indices and hashed character features, plus lexicon membership."""
        lexicon_idx = (
            pc.index_in(words, self._lexicon).fill_null(len(self._lexicon)).to_numpy()
        )
        return *_extract_char_features(words), self._listed_in[lexicon_idx]

    def _scores(
        self, word_idx: np.ndarray, feature_idx: np.ndarray, in_lexicon: np.ndarray
    ) -> np.ndarray:
        scores = self._listing.T @ in_lexicon.T
        for row, weights in zip(scores, self._spelling, strict=True):
            row += np.bincount(word_idx, weights.take(feature_idx), len(in_lexicon))
        return scores

    def _gradients(
        self, words: pa.Array, labels: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each weight array's gradient: expected minus observed feature counts, per word."""
        word_idx, feature_idx, in_lexicon = self._features(words)
        emissions = crf.compute_potentials(
            self._scores(word_idx, feature_idx, in_lexicon)
        )
        transitions = np.exp(self.transitions)
        messages = crf.forward_backward(emissions, transitions, starts)
        one_hot = np.eye(len(self.languages), dtype=np.float32)[labels]
        errors = (messages.marginals() - one_hot.T) / len(labels)
        for row, weights in zip(errors, self._spelling, strict=True):
            gradient = np.bincount(feature_idx, row.take(word_idx), len(weights))
            yield gradient.astype(np.float32) + _WEIGHT_DECAY * weights
        yield in_lexicon.T @ errors.T
        non_starts = np.setdiff1d(np.arange(len(labels)), starts)
        expected = crf.expected_transitions(messages, emissions, transitions, starts)
        yield (expected - one_hot[non_starts - 1].T @ one_hot[non_starts]) / len(labels)


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose identified language scores at least `min_score`."""
    if not model.languages and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise NotEnoughDataError(
            "No text is labelled with a language, so all would be dropped"
        )
    scored = docs.select(
        *alias_to_internal_names(docs), model.identify("text").alias("found")
    )
    is_known = F.col("found.lang") != UNDETERMINED
    return scored.filter(is_known & (F.col("found.score") >= min_score)).select(
        restore_column_names(docs)
    )


def _sample_training_data(docs: DataFrame, config: LanguageTrainingConfig) -> pa.Table:
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    lang_counts = (
        labelled.groupBy("lang").count().limit(config.max_languages + 1).toArrow()
    )
    if len(lang_counts) > config.max_languages:
        raise ValueError(
            f"The labels name over {config.max_languages} languages (max_languages)"
        )
    docs_per_lang = min(
        config.docs_per_language, max(config.total_docs // max(len(lang_counts), 1), 1)
    )
    candidates = (
        labelled.join(
            F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .filter(sample_prefilter(sample_hash, F.col("count"), docs_per_lang))
        .withColumn(
            "text", random_excerpt("text", sample_hash, config.excerpt_characters)
        )
    )
    row_num = F.row_number().over(
        Window.partitionBy("lang").orderBy(sample_hash, "text")
    )
    sample = candidates.withColumn("turn", row_num).filter(
        F.col("turn") <= docs_per_lang
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("turn", "ascending")])


def _group_words_by_language(
    sample: pa.Table, char_classes: np.ndarray
) -> dict[str, list[list[bytes]]]:
    excerpts = sample["text"].combine_chunks().cast(pa.large_string())
    words = _tokenize(excerpts, char_classes)
    examples: dict[str, list[list[bytes]]] = {}
    for lang, (start, end) in zip(
        sample["lang"].to_pylist(), pairwise(words.bounds), strict=True
    ):
        if end > start:
            examples.setdefault(lang, []).append(words.values[start:end].to_pylist())
    return examples


def _most_common_words(excerpts: list[list[bytes]]) -> list[bytes]:
    doc_freqs = Counter(word for words in excerpts for word in set(words))
    return sorted(doc_freqs, key=lambda word: (-doc_freqs[word], word))[:_LEXICON_SIZE]


def _build_code_switched_batch(
    examples: list[list[list[bytes]]], rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Sample a batch of code-switched sequences and return its words, labels and start offsets."""
    words, labels, starts = [], [], []
    batch_size = max(_SEQUENCES_PER_STEP, ceil(_SEQUENCES_PER_LANGUAGE * len(examples)))
    for span_count in rng.integers(1, _MAX_SPANS_PER_SEQUENCE + 1, batch_size):
        starts.append(len(words))
        for label in rng.integers(len(examples), size=span_count):
            example = examples[label][rng.integers(len(examples[label]))]
            offset = rng.integers(len(example))
            span = example[offset : offset + rng.integers(1, _MAX_SPAN_WORDS + 1)]
            words += span
            labels += [label] * len(span)
    return pa.array(words, pa.large_binary()), np.array(labels), np.array(starts)


def _tokenize(chunk: pa.LargeStringArray, char_classes: np.ndarray) -> texts.Tokens:
    data, bounds = texts.unpack(pc.utf8_lower(chunk))
    code_points, offsets, bounds = characters.decode(data, bounds)
    categories = char_classes.take(code_points)
    in_word = categories == characters.LETTER
    # A run of combining marks belongs to a word only if it follows a letter in the same text.
    marks = np.flatnonzero(categories == characters.MARK)
    is_text_start = np.isin(marks, bounds)
    is_run_start = (np.diff(marks, prepend=-2) > 1) | is_text_start
    follows_letter = (in_word[marks - 1] & ~is_text_start)[is_run_start]
    in_word[marks] = follows_letter[np.cumsum(is_run_start) - 1]
    return texts.split_runs(data, bounds, in_word, offsets)


def _extract_char_features(words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    code_points, _, bounds = characters.decode(*texts.unpack(words))
    char_to_word = texts.segment_ids(bounds)
    lengths = np.diff(bounds)
    remaining_chars = bounds[char_to_word + 1] - np.arange(len(code_points))
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    word_indices, hashes = [], []
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        ngram_hashes = (
            ngram_hashes + np.roll(code_points, 1 - size)
        ) * _HASH_MULTIPLIER
        eligible_idx = np.flatnonzero(lengths >= size)
        starts_by_type = [bounds[eligible_idx], bounds[eligible_idx + 1] - size]
        if size in _NGRAM_SIZES:
            starts_by_type.append(np.flatnonzero(remaining_chars >= size))
        for feature_type, starts in enumerate(starts_by_type):
            word_indices.append(char_to_word[starts])
            hashes.append(
                (ngram_hashes[starts] + feature_type) * _HASH_MULTIPLIER
                >> 64 - _FEATURE_BITS
            )
    return np.concatenate(word_indices), np.concatenate(hashes).view(np.int64)
