"""Score texts by masked pseudo-likelihood, predicting each token from its left and right context.

Tokens are runs of alphanumeric characters, or of other non-whitespace characters, after ASCII
lowercasing. The most frequent tokens in the corpus each get an id. Out-of-vocabulary (OOV) tokens
are split into word pieces, falling back to single bytes, so distinct tokens never share an
encoding. Pieces serve as targets and context just like whole tokens, and a token's log-likelihood
is the sum over its pieces.

Training covers every token in the corpus. Each document is hashed to a round and to a lane (a
training partition) within that round. Every lane starts from the shared weights and runs gradient
descent on its documents in hash order, and Spark averages the weight deltas before the next round.
The round and lane counts depend only on the number of ids, so the model is independent of file
layout, input partitioning and core count. A short warm-up on a bounded sample runs first to keep
hidden units aligned across lanes.

Documents must have `doc_id` and `text` columns. Edge cases:

- A null or empty text has no tokens, a log-likelihood of 0 and a null perplexity. Long texts are
  not truncated. Frequency ties in the vocabulary are broken by byte order.
- Duplicate rows each contribute to training and receive identical scores.
- Empty input produces empty output. Extra columns never cause name conflicts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinemill.llm import texts
from kinemill.llm.fitting import Adam, sample_excerpts
from kinemill.llm.window_network import Weights, WindowNetwork
from kinemill.llm.word_pieces import WordPieces, possible_pieces
from kinemill.sources.storage import create_scratch_dir, staged

# Byte classes: 0 = token separator, 1 = punctuation, 2 = alphanumeric.
_BYTE_CLASS = (~texts.build_byte_mask(texts.WHITESPACE)).astype(
    np.uint8
) + texts.build_byte_mask(texts.ALPHANUMERIC)
_WARM_UP_BATCH = 2**12
_BATCH = 2**15
_SCORED_AT_ONCE = 2**17
_CHUNK_BYTES = 2**20
_WARM_UP_RATE, _RATE = 0.02, 0.005
# Slice size and fan-in for the tree aggregation of weight deltas.
_WEIGHTS_PER_SLICE = 2**15
_LANES_AT_ONCE = 256
# Number of batches whose token counts a task pre-aggregates before emitting them.
_COUNT_MERGE_SIZE = 8
_DELTAS_SCHEMA = "lane long, first long, tokens long, change binary"
_COUNTS_SCHEMA = "item binary, count long"


@dataclass(frozen=True)
class MaskedTrainingConfig:
    """Hyperparameters for the network size, training epochs and warm-up sample.

    Each lane trains on about `lane_ids` ids before its weight delta is averaged with the others.
    """

    vocabulary_size: int = 8192
    reach: int = 2
    embedding_width: int = 16
    hidden_units: int = 32
    epochs: int = 1
    warm_up_docs: int = 2000
    excerpt_characters: int = 2000
    warm_up_steps: int = 150
    seed: int = 42
    word_pieces: int = 4096
    lane_ids: int = 2**20

    def schedule(self, ids: int) -> tuple[int, int]:
        """Return (rounds per epoch, lanes per round). Each doubling of the corpus adds a round."""
        num_tasks = max(ceil(ids / self.lane_ids), 1)
        return num_tasks.bit_length(), ceil(num_tasks / num_tasks.bit_length())


class MaskedLanguageModel:
    """A whole-token vocabulary, word pieces for OOV tokens, and a network that predicts both.

    Word piece ids start after the vocabulary ids.
    """

    def __init__(
        self,
        token_counts: dict[bytes, int],
        piece_counts: dict[bytes, int],
        config: MaskedTrainingConfig,
    ) -> None:
        self.vocabulary = pa.array(token_counts, pa.large_binary())
        self.pieces = WordPieces(piece_counts)
        self._reach = config.reach
        id_counts = [
            *token_counts.values(),
            *(piece_counts.get(piece, 0) for piece in self.pieces.values),
        ]
        self.corpus_ids = sum(id_counts)
        self._id_type = np.min_scalar_type(len(id_counts))
        self.network = WindowNetwork.from_counts(
            np.array(id_counts),
            2 * config.reach,
            config.embedding_width,
            config.hidden_units,
            config.seed,
        )

    def score(self, text: Column | str) -> Column:
        """Return a struct of each text's `n_tokens` and total `log_likelihood` (natural log)."""

        def score_chunk(chunk: pa.LargeStringArray) -> pa.StructArray:
            tokens = _tokens(chunk)
            log_likelihoods = self._log_likelihoods(*self._encode(tokens))
            return texts.to_struct_array(
                n_tokens=np.diff(tokens.bounds), log_likelihood=log_likelihoods
            )

        return texts.map_texts(
            text, score_chunk, "n_tokens long, log_likelihood double"
        )

    def encode(self, text: Column | str) -> Column:
        """Return a struct of each text's `n_tokens` and binary-packed token and piece `ids`."""

        def encode_chunk(chunk: pa.LargeStringArray) -> pa.StructArray:
            ids, bounds = self._encode(tokens := _tokens(chunk))
            packed = texts.pack(
                ids.astype(self._id_type), bounds * self._id_type.itemsize
            )
            return texts.to_struct_array(
                n_tokens=np.diff(tokens.bounds), ids=packed.cast(pa.binary())
            )

        return texts.map_texts(text, encode_chunk, "n_tokens long, ids binary")

    def score_encoded(self, ids: Column | str) -> Column:
        """Return the log-likelihood of the `ids` produced by `encode`."""

        @F.arrow_udf("double")
        def log_likelihood_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(self._log_likelihoods(*self._unpack(batch)))

        # Prevent the optimizer from duplicating the UDF call in every expression that uses it.
        return log_likelihood_udf.asNondeterministic()(ids)

    def warm_up(
        self, excerpts: pa.LargeStringArray, config: MaskedTrainingConfig
    ) -> None:
        """Pretrain the network on random mini-batches from a small sample of texts."""
        targets, bounds = self._encode(_tokens(excerpts))
        contexts = self._neighbours(targets, bounds)
        optimizer = Adam(self.network.weights)
        rng = np.random.default_rng(config.seed)
        for _ in range(config.warm_up_steps if len(targets) else 0):
            batch = rng.integers(len(targets), size=_WARM_UP_BATCH)
            optimizer.step(
                self.network.gradients(contexts[batch], targets[batch]), _WARM_UP_RATE
            )

    def descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train for one pass over a lane's encoded texts and yield the weight delta in slices."""
        if (first_batch := next(batches, None)) is None:
            return
        initial_weights = self.network.weights
        network = WindowNetwork(
            Weights(*map(np.copy, initial_weights)), self.network.levels
        )
        optimizer = Adam(_slice_weights(network.weights))
        num_targets = 0
        for chunk in _rechunk(batch["ids"] for batch in chain([first_batch], batches)):
            targets, bounds = self._unpack(chunk)
            contexts = self._neighbours(targets, bounds)
            num_targets += len(targets)
            for batch in _interleaved_batches(len(targets)):
                examples = contexts.take(batch, axis=0), targets.take(batch)
                optimizer.step(_slice_weights(network.gradients(*examples)), _RATE)
        delta = np.concatenate(network.weights, axis=None) - np.concatenate(
            initial_weights, axis=None
        )
        for start in range(0, len(delta) if num_targets else 0, _WEIGHTS_PER_SLICE):
            delta_slice = delta[start : start + _WEIGHTS_PER_SLICE]
            yield _to_delta_batch(
                first_batch["lane"][0].as_py(), start, num_targets, delta_slice
            )

    def _log_likelihoods(self, targets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        contexts = self._neighbours(targets, bounds)
        log_probs = np.zeros(len(targets))
        for start in range(0, len(targets), _SCORED_AT_ONCE):
            batch = slice(start, start + _SCORED_AT_ONCE)
            log_probs[batch] = self.network.log_probabilities(
                contexts[batch], targets[batch]
            )
        return texts.segment_sums(log_probs, bounds)

    def _unpack(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = texts.unpack(encoded.cast(pa.large_binary()))
        return data.view(self._id_type), bounds // self._id_type.itemsize

    def _encode(self, tokens: texts.Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the token and word piece ids in order, along with each text's offsets."""
        vocab_ids = pc.index_in(tokens.values, self.vocabulary).fill_null(-1).to_numpy()
        oov_indices = np.flatnonzero(vocab_ids < 0)
        piece_ids, bounds = self.pieces.split(tokens.values.take(oov_indices))
        lengths = np.ones(len(vocab_ids), np.int64)
        lengths[oov_indices] = np.diff(bounds)
        ids = np.repeat(vocab_ids, lengths)
        ids[ids < 0] = piece_ids + len(self.vocabulary)
        return ids, texts.lengths_to_bounds(lengths)[tokens.bounds]

    def _neighbours(self, targets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the context window of each id, padded at text boundaries."""
        pad_id = len(self.vocabulary) + len(self.pieces.values)
        shifts = [shift for shift in range(-self._reach, self._reach + 1) if shift]
        contexts = np.empty((len(targets), len(shifts)), self._id_type)
        for column, shift in enumerate(shifts):
            contexts[:, column] = np.roll(targets, -shift)
            pad_rows = (bounds[:, None] + np.arange(*sorted((0, -shift)))).ravel()
            contexts[pad_rows[(pad_rows >= 0) & (pad_rows < len(targets))], column] = (
                pad_id
            )
        return contexts


def train_masked_model(
    docs: DataFrame, config: MaskedTrainingConfig = MaskedTrainingConfig()
) -> MaskedLanguageModel:
    """Build the vocabulary, warm up the network and train it on the full corpus."""
    return _train(docs, config)[0]


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, `log_likelihood` and per-token `perplexity`."""
    scores = docs.select("doc_id", model.score("text").alias("score"))
    return _with_perplexity(scores.select("doc_id", "score.*"))


def score_corpus(
    docs: DataFrame, config: MaskedTrainingConfig = MaskedTrainingConfig()
) -> DataFrame:
    """Train on `docs` and score them as `score_documents` does, encoding them only once."""
    model, encoded = _train(docs, config)
    log_likelihood = model.score_encoded("ids").alias("log_likelihood")
    return _with_perplexity(encoded.select("doc_id", "n_tokens", log_likelihood))


def _with_perplexity(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def _train(
    docs: DataFrame, config: MaskedTrainingConfig
) -> tuple[MaskedLanguageModel, DataFrame]:
    """Return the trained model and the materialized encoded documents."""
    corpus = docs.select(texts.sanitize_text("text").alias("text"))
    model = MaskedLanguageModel(*_count_vocabulary(corpus, config), config)
    sample_limits = config.warm_up_docs, config.excerpt_characters
    model.warm_up(sample_excerpts(docs, *sample_limits, config.seed), config)

    rounds, lanes = config.schedule(model.corpus_ids)
    encoded = docs.select("doc_id", model.encode("text").alias("coded")).select(
        "doc_id", "coded.*"
    )
    encoded = encoded.withColumn(
        "ticket", F.xxhash64(F.lit(config.seed), "doc_id", "ids")
    )
    encoded = _materialize_by_round(
        encoded.withColumn("round", F.pmod("ticket", F.lit(rounds)))
    )
    lane = F.pmod(F.xxhash64("ticket"), F.lit(lanes)).cast("int").alias("lane")
    for step in range(config.epochs * rounds):
        round_docs = encoded.filter(F.col("round") == step % rounds).select(
            lane, "ticket", "ids"
        )
        round_docs = round_docs.repartitionById(lanes, "lane").sortWithinPartitions(
            "ticket"
        )
        _apply_average(
            model.network.weights,
            round_docs.mapInArrow(model.descend, _DELTAS_SCHEMA),
            lanes,
        )
    return model, encoded


def _materialize_by_round(encoded: DataFrame) -> DataFrame:
    """Stage the table in shared storage by round, uncompressed as packed ids compress poorly."""
    spark = encoded.sparkSession
    path = f"{create_scratch_dir(spark)}/encoded"
    writer = encoded.write.option("parquet.enable.dictionary", False)
    writer.parquet(path, partitionBy="round", compression="none")
    return spark.read.schema(encoded.schema).parquet(path)


def _slice_weights(weights: Weights) -> list[np.ndarray]:
    """Split the weights into views small enough to be updated within the CPU cache."""
    return [
        array.reshape(-1)[start : start + _WEIGHTS_PER_SLICE]
        for array in weights
        for start in range(0, array.size, _WEIGHTS_PER_SLICE)
    ]


def _apply_average(weights: Weights, changes: DataFrame, lanes: int) -> None:
    """Average the per-lane deltas and add the result to `weights` in place."""
    while lanes > 1:
        changes = changes.withColumn("group", F.expr(f"lane DIV {_LANES_AT_ONCE}"))
        changes = changes.groupBy("first", "group").applyInArrow(
            _average_deltas, _DELTAS_SCHEMA
        )
        lanes = ceil(lanes / _LANES_AT_ONCE)
    slices = changes.toArrow().sort_by("first")["change"].to_pylist()
    delta = np.frombuffer(b"".join(slices), np.float32)
    for array in weights if slices else ():
        array += delta[: array.size].reshape(array.shape)
        delta = delta[array.size :]


def _rechunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Regroup encoded texts into chunks whose boundaries are independent of the input batching."""
    buffer, buffered_bytes = [], 0
    for encoded in chain.from_iterable(batch.to_pylist() for batch in batches):
        buffer.append(encoded)
        buffered_bytes += len(encoded)
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.array(buffer, pa.large_binary())
            buffer, buffered_bytes = [], 0
    yield pa.array(buffer, pa.large_binary())


def _tokens(chunk: pa.LargeStringArray) -> texts.Tokens:
    data, bounds = texts.unpack(pc.ascii_lower(chunk))
    return texts.split_runs(data, bounds, _BYTE_CLASS.take(data))


def _interleaved_batches(count: int) -> Iterator[np.ndarray]:
    """Split `count` token indices into strided batches, so that each batch spans many texts."""
    num_batches = -(-count // _BATCH)
    return (np.arange(start, count, num_batches) for start in range(num_batches))


def _count_vocabulary(
    corpus: DataFrame, config: MaskedTrainingConfig
) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """Return the counts of the most frequent tokens and of the word pieces of OOV tokens."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for count_batches in batched(
            map(_count_batch_tokens, batches), _COUNT_MERGE_SIZE
        ):
            by_item = pa.Table.from_batches(count_batches).group_by(
                "item", use_threads=False
            )
            for sums in by_item.aggregate([("count", "sum")]).to_batches():
                yield _to_counts_batch(sums["item"], sums["count_sum"])

    # Another map-side aggregation before the shuffle would be expensive and merge few tokens.
    partial_counts = corpus.mapInArrow(count_partition, _COUNTS_SCHEMA).repartition(
        "item"
    )
    with staged(corpus.sparkSession, _sum_counts(partial_counts)) as token_counts:
        vocab_counts = _most_frequent(token_counts, config.vocabulary_size)
        candidates = _count_pieces(token_counts, vocab_counts, possible_pieces)
        with staged(corpus.sparkSession, candidates) as staged_candidates:
            pieces = WordPieces(_most_frequent(staged_candidates, config.word_pieces))
        piece_counts = _count_pieces(token_counts, vocab_counts, pieces.uses).collect()
    piece_counts.sort(key=lambda row: (-row["count"], row["item"]))
    return vocab_counts, {bytes(item): count for item, count in piece_counts}


def _count_pieces(
    token_counts: DataFrame, vocab_counts: dict[bytes, int], extract_pieces: Callable
) -> DataFrame:
    """Sum the counts of the word pieces that `extract_pieces` finds in OOV tokens."""
    vocabulary = pa.array(vocab_counts, pa.binary())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            oov_rows = batch.filter(pc.invert(pc.is_in(batch["item"], vocabulary)))
            tokens = oov_rows["item"].cast(pa.large_binary())
            for piece_counts in (
                extract_pieces(tokens, oov_rows["count"].to_numpy())
                if len(oov_rows)
                else ()
            ):
                yield _to_counts_batch(*piece_counts)

    return _sum_counts(token_counts.mapInArrow(count_partition, _COUNTS_SCHEMA))


def _count_batch_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = pa.chunked_array(
        [_tokens(chunk).values for chunk in texts.iter_chunks(batch["text"])]
    )
    return _to_counts_batch(*tokens.value_counts().flatten())


def _sum_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("item").agg(F.sum("count").alias("count"))


def _most_frequent(counts: DataFrame, size: int) -> dict[bytes, int]:
    """Return the top `size` items, prefiltering by count so tasks don't each send `size` rows."""
    by_magnitude = counts.groupBy(F.length(F.bin("count"))).count().collect()
    min_count, num_candidates = 1, 0
    for bits, num_items in sorted(by_magnitude, reverse=True):
        if num_candidates < size:
            min_count = 2 ** (bits - 1)
            num_candidates = num_candidates + num_items
    top_items = (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "item")
        .limit(size)
    )
    return {bytes(item): count for item, count in top_items.collect()}


def _to_counts_batch(items: pa.Array, counts: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"item": items.cast(pa.binary()), "count": counts})


def _average_deltas(changes: pa.Table) -> pa.Table:
    """Average one slice's deltas weighted by token count, using the group id as the output lane."""
    changes = changes.sort_by("lane")
    token_counts = changes["tokens"].to_numpy()
    deltas = (
        np.frombuffer(packed.as_buffer(), np.float32) for packed in changes["change"]
    )
    mean = (
        sum(delta * count for delta, count in zip(deltas, token_counts, strict=True))
        / token_counts.sum()
    )
    group, start = (changes[name][0].as_py() for name in ("group", "first"))
    return pa.Table.from_batches(
        [_to_delta_batch(group, start, token_counts.sum(), mean)]
    )


def _to_delta_batch(
    lane: int, first: int, tokens: int, delta: np.ndarray
) -> pa.RecordBatch:
    packed = delta.astype(np.float32).tobytes()
    return pa.RecordBatch.from_pylist(
        [dict(lane=lane, first=first, tokens=tokens, change=packed)]
    )
