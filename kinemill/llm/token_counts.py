"""Count SentencePiece BPE tokens without materializing them.

Texts are split into fixed-size chunks regardless of token boundaries, and the vocabulary's
transducer processes the chunks in parallel. This gives each chunk a *state map* from each possible
entry state to its exit state and emitted token count. State maps compose associatively, so a
parallel prefix scan yields the cumulative count at every chunk for texts of any length. Documents
are counted within their partitions, without a shuffle.

Input documents must have `doc_id` and `text` columns. Edge cases:

- A null or empty text has zero bytes and zero tokens. Long texts are not truncated, and invalid
  UTF-8 is counted as replacement characters.
- Special token strings such as `<s>` are treated as plain text, and no special tokens are added.
- Tied merges are applied leftmost first. A text with exactly `limit` tokens is within the limit.
- Duplicate rows each get a count. Empty input produces no rows, and extra columns are ignored.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemill.llm import texts
from kinemill.llm.characters import decode
from kinemill.llm.piece_vocabulary import SPACE_MARK, PieceVocabulary
from kinemill.llm.transducer import END, START_STATE, CountingTransducer


class ScanSettings(NamedTuple):
    """Performance settings for the scan. These do not affect token counts."""

    chunk_symbols: int = 128
    # Lookback length. This many preceding symbols almost always determine a chunk's entry state.
    run_up: int = 16
    chunks_at_once: int = 4_096
    # A worker resets its transition table once it exceeds this many states (about 1.5 kB each).
    max_states: int = 100_000


class StateMaps(NamedTuple):
    """The next chunk's entry index and the emitted token count, per chunk and entry state."""

    onward: np.ndarray
    counts: np.ndarray

    def then(self, other: "StateMaps") -> "StateMaps":
        """Compose maps pairwise, applying `self` first and then `other`."""
        next_entries, counts = (
            np.take_along_axis(array, self.onward, axis=1) for array in other
        )
        return StateMaps(next_entries, self.counts + counts)

    def prefixes(self) -> "StateMaps":
        """Compute the inclusive prefix scan of the maps in O(log n) steps."""
        next_entries = self.onward.copy()
        counts = self.counts.copy()
        stride = 1
        while stride < len(next_entries):
            preceding = StateMaps(next_entries[:-stride], counts[:-stride])
            next_entries[stride:], counts[stride:] = preceding.then(
                StateMaps(next_entries[stride:], counts[stride:])
            )
            stride *= 2
        return StateMaps(next_entries, counts)


def count_tokens(docs: DataFrame, vocabulary: PieceVocabulary, limit: int) -> DataFrame:
    """Return `n_bytes`, `n_tokens` and `over_limit` (`n_tokens > limit`) for each document."""
    # Broadcast the vocabulary-sized transducer so workers reuse its transition table across tasks.
    broadcast_transducer = docs.sparkSession.sparkContext.broadcast(
        CountingTransducer(vocabulary)
    )

    def count_batch(batch: pa.LargeStringArray) -> pa.Array:
        return pa.array(count_batch_tokens(broadcast_transducer.value, batch))

    token_counts = docs.select(
        "doc_id",
        F.octet_length(texts.sanitize_text("text")).cast("long").alias("n_bytes"),
        texts.map_texts("text", count_batch, "long").alias("n_tokens"),
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def count_batch_tokens(
    transducer: CountingTransducer,
    batch: pa.LargeStringArray,
    settings: ScanSettings = ScanSettings(),
) -> np.ndarray:
    """Return the token count of each text in a batch."""
    chunks, bounds = _chunk_symbols(transducer, batch, settings.chunk_symbols)
    cumulative_counts = [np.zeros(1, np.int64)]
    state = START_STATE
    for start in range(0, len(chunks), settings.chunks_at_once):
        if len(transducer) > settings.max_states:
            state = transducer.forget_all_but(state)
        columns = np.ascontiguousarray(
            chunks[start : start + settings.chunks_at_once].T
        )
        maps, final_states = _build_state_maps(
            transducer, columns, state, settings.run_up
        )
        next_entries, counts = maps.prefixes()
        cumulative_counts.append(cumulative_counts[-1][-1] + counts[:, 0])
        state = final_states[next_entries[-1, 0]]
    return np.diff(np.concatenate(cumulative_counts)[bounds])


def _chunk_symbols(
    transducer: CountingTransducer, batch: pa.LargeStringArray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols, one chunk per row, and per-text chunk bounds. Texts are `END`-padded."""
    code_points, _, bounds = decode(*texts.unpack(batch))
    lengths = np.diff(bounds)
    has_prefix = (lengths > 0) & transducer.vocabulary.adds_prefix
    chunk_bounds = texts.lengths_to_bounds((has_prefix + lengths) // chunk_size + 1)
    segment_lengths = np.column_stack(
        [has_prefix, lengths, np.diff(chunk_bounds) * chunk_size - has_prefix - lengths]
    )
    is_text = np.repeat(
        np.tile([False, True, False], len(batch)), segment_lengths.ravel()
    )
    space_symbol = transducer.symbols(ord(SPACE_MARK))
    symbols = np.full(len(is_text), END, space_symbol.dtype)
    symbols[is_text] = transducer.symbols(code_points)
    symbols[chunk_bounds[:-1][has_prefix] * chunk_size] = space_symbol
    return symbols.reshape(-1, chunk_size), chunk_bounds


def _build_state_maps(
    transducer: CountingTransducer,
    columns: np.ndarray,
    initial_state: int,
    lookback: int,
) -> tuple[StateMaps, np.ndarray]:
    """Return the state maps of consecutive chunks and the last chunk's possible exit states.

    Each map starts with the entry state predicted from a short lookback, then grows to cover every
    exit state of the previous chunk. Mispredictions only propagate far in repetitive text, such as
    a long run of dashes, so chunks with the same predicted state are extended together.
    """
    num_chunks = columns.shape[1]
    predicted, _ = transducer.run(
        np.full(num_chunks - 1, START_STATE, np.int32), columns[-lookback:, :-1]
    )
    predicted = np.append(np.int32(initial_state), predicted)
    entries, exits, counts = (
        [array] for array in (predicted, *transducer.run(predicted, columns))
    )
    while True:
        exit_states = np.column_stack(exits)
        entry_states = np.column_stack(entries)
        matches = exit_states[:-1, :, None] == entry_states[1:, None, :]
        unmatched_chunks, unmatched_exits = np.nonzero(~matches.any(axis=2))
        if not len(unmatched_chunks):
            next_entries = np.vstack([matches.argmax(axis=2), np.arange(len(exits))])
            return (
                StateMaps(next_entries, np.column_stack(counts).astype(np.int64)),
                exit_states[-1],
            )
        alternate_states = np.arange(len(transducer), dtype=np.int32)
        alternate_states[predicted[unmatched_chunks + 1]] = exit_states[
            unmatched_chunks, unmatched_exits
        ]
        entries.append(alternate_states[predicted])
        exits.append(exits[0].copy())
        counts.append(counts[0].copy())
        changed = np.flatnonzero(entries[-1] != predicted)
        exits[-1][changed], counts[-1][changed] = transducer.run(
            entries[-1][changed], columns[:, changed]
        )
