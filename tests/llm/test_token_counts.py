"""Test token counts against SentencePiece and a reference BPE implementation."""

import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kinemill.llm import jobs
from kinemill.llm.piece_vocabulary import SPACE_MARK, PieceVocabulary
from kinemill.llm.token_counts import (
    ScanSettings,
    StateMaps,
    count_tokens,
    count_batch_tokens,
)
from kinemill.llm.transducer import CountingTransducer
from tests.llm import made_up

TINY_CHUNKS = ScanSettings(chunk_symbols=3, run_up=1, chunks_at_once=7, max_states=20)


@pytest.fixture(scope="module")
def model_file():
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def transducer(model_file):
    return CountingTransducer(PieceVocabulary.from_file(model_file))


@pytest.fixture(scope="module")
def expected(model_file):
    encode = SentencePieceProcessor(model_file=model_file).encode
    return lambda texts: [len(ids) for ids in encode(texts)]


def counted(transducer, texts, scan_settings=ScanSettings()):
    return count_batch_tokens(
        transducer, pa.array(texts, pa.large_string()), scan_settings
    ).tolist()


def reference_bpe_merge(text, scores):
    tokens = list(text)
    while candidates := [
        (-scores[left + right], pos)
        for pos, (left, right) in enumerate(pairwise(tokens))
        if left + right in scores
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


def test_document_token_counts_match_sentencepiece(spark, any_corpus, expected):
    docs = made_up.read_table_rows(any_corpus, "documents")
    texts = [doc["text"] or "" for doc in docs]
    expected_rows = [
        (doc["doc_id"], len(text.encode()), count, count > 4_096)
        for doc, text, count in zip(docs, texts, expected(texts))
    ]
    result_df = jobs.document_token_counts(spark, any_corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )


def test_counts_match_sentencepiece_for_every_piece_in_random_context(
    transducer, expected
):
    rng = random.Random(1)
    pieces = transducer.vocabulary.pieces
    texts = [rng.choice(pieces) + piece + rng.choice(pieces) for piece in pieces]
    texts += ["<s>", "a</s> <unk>", "<0x0A>", f" {SPACE_MARK} ", "\U0010ffff�\x00"]
    assert counted(transducer, texts) == expected(texts)


@pytest.mark.parametrize("unit", [" ", "-", "x", "ha", "\r", "=-", f"{SPACE_MARK} "])
def test_state_propagates_across_chunks_of_repetitive_text(transducer, expected, unit):
    sizes = [*range(40), 127, 128, 129, 5_001]
    texts = [prefix + unit * size + "t" for size in sizes for prefix in ("", "e", "\n")]
    texts.append("e" + unit * 300_000)
    assert counted(transducer, texts) == expected(texts)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("the ringsé.\r\n")))
def test_counts_are_independent_of_chunk_size_and_state_limit(
    transducer, expected, texts
):
    assert counted(transducer, texts, TINY_CHUNKS) == expected(texts)


@pytest.mark.parametrize("seed", range(20))
def test_synthetic_vocabularies_with_tied_merges_match_reference_bpe(seed):
    rng = random.Random(seed)
    scores = dict.fromkeys(["a", "b", "c", SPACE_MARK], -99.0)
    for rank in range(25):
        tokens = reference_bpe_merge(
            "".join(rng.choices("aab" + "c" * (seed % 2), k=40)), scores
        )
        scores.setdefault(
            "".join(rng.choice(list(pairwise(tokens)))), -float(rank // 3)
        )
    texts = [
        "".join(rng.choices("abc", [5, 3, 1], k=rng.randrange(60))) for _ in range(200)
    ]
    transducer = CountingTransducer(PieceVocabulary(scores, adds_prefix=False))
    expected_counts = [len(reference_bpe_merge(text, scores)) for text in texts]
    assert (
        counted(transducer, texts, ScanSettings(chunk_symbols=4, run_up=1))
        == expected_counts
    )


def test_prefix_scan_matches_sequential_state_transitions():
    rng = np.random.default_rng(0)
    maps = StateMaps(rng.integers(4, size=(37, 4)), rng.integers(9, size=(37, 4)))
    end_states, counts = maps.prefixes()
    for start_state in range(4):
        state, total = start_state, 0
        for chunk in range(37):
            state, total = maps.onward[chunk, state], total + maps.counts[chunk, state]
            assert (end_states[chunk, start_state], counts[chunk, start_state]) == (
                state,
                total,
            )


def test_token_limit_is_inclusive_and_plan_has_no_shuffle(spark, transducer, capsys):
    docs = made_up.table(
        spark, "documents", made_up.make_documents(["a b c", "a b c d"])
    )
    result_df = count_tokens(docs, transducer.vocabulary, limit=3)
    assert sorted(result_df.collect()) == [(0, 5, 3, False), (1, 7, 4, True)]
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_rejects_unsupported_models(model_file, tmp_path):
    # Patch the model's algorithm field from BPE to unigram.
    patched_model = (
        Path(model_file).read_bytes().replace(b"\x18\x02\x20\x80", b"\x18\x01\x20\x80")
    )
    (path := tmp_path / "unigram.model").write_bytes(patched_model)
    with pytest.raises(ValueError, match="BPE as its algorithm"):
        PieceVocabulary.from_file(str(path))
    with pytest.raises(ValueError, match="rank below"):
        PieceVocabulary({"a": -9.0, "b": -9.0, "ab": -2.0, "aba": -1.0})


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.document_token_counts(spark, empty_corpus).collect() == []
