"""Test spelling variant grouping against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from kinemill.llm.letter_tree import (
    ThresholdEncoder,
    KdTree,
    find_one_edit_pairs,
    to_code_point_matrix,
)
from kinemill.llm.spelling import VariantConfig, group_spellings, extract_words
from kinemill.operators.joins import BROADCAST_BYTES_SETTING
from kinemill.sources.tables import create_small_table
from tests.comparing import assert_same_rows
from tests.llm import made_up


def is_spelling_variant(first, second):
    if len(first) == len(second):
        return sum(map(str.__ne__, first, second)) == 1
    shorter, longer = sorted((first, second), key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def brute_force_groups(occurrences, config=VariantConfig()):
    counts = Counter(
        word for word in occurrences if len(word or "") >= config.min_length
    )
    counts = {word: n for word, n in counts.items() if n >= config.min_count}
    neighbours = {
        word: [other for other in counts if is_spelling_variant(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        dict(
            word=word,
            form=forms.get(word),
            root=find_root(word),
            n=n,
            n_near=len(neighbours[word]),
        )
        | {"form_n": counts.get(forms.get(word))}
        for word, n in counts.items()
    ]


def run_group_spellings(spark, occurrences, config):
    return group_spellings(
        create_small_table(spark, zip(occurrences), "word string"), config
    )


def random_words(alphabet, lengths, count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


def test_edge_case_documents_match_brute_force(spark):
    texts = ["Grüße GRÜßE grüße×2 " * 3, "x" * 2_000 + " " + "x" * 2_001] * 3 + [
        "x" * 50_000
    ] * 2
    docs = made_up.make_edge_case_documents() + made_up.make_documents(texts, 5_000)
    words_per_doc = (
        re.findall("[A-Za-z\xc0-\xff]+", doc["text"] or "") for doc in docs
    )
    occurrences = [
        word.encode().lower().decode() for words in words_per_doc for word in words
    ]
    result_df = group_spellings(extract_words(made_up.table(spark, "documents", docs)))
    assert_same_rows(result_df, brute_force_groups(occurrences))


def test_preferred_forms_require_double_frequency_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    chain = {"b" * i + "a" * (9 - i): 3 * 2**i for i in range(8)}
    counts = chain | {
        "motor": 3,
        "rotor": 6,
        "mótor": 6,
        "meter": 4,
        "metre": 99,
        "peter": 7,
    }
    occurrences = [*Counter(counts).elements(), None, "", "rare!", *["moto"] * 50]
    rows_by_word = {
        row.word: row
        for row in run_group_spellings(spark, occurrences, VariantConfig()).collect()
    }
    assert rows_by_word.keys() == counts.keys()
    assert {rows_by_word[word].root for word in chain} == {"bbbbbbbaa"}
    assert rows_by_word["motor"] == ("motor", "mótor", "mótor", 3, 2, 6)
    assert rows_by_word["meter"] == ("meter", None, "meter", 4, 1, None)
    assert rows_by_word["metre"] == ("metre", None, "metre", 99, 0, None)


@pytest.mark.parametrize("sample_words", [0, 60, 10_000])
def test_finds_all_variants_with_small_partitions_and_anagram_skew(
    spark, configure, sample_words
):
    configure(BROADCAST_BYTES_SETTING, sample_words)
    anagrams = [
        "".join(letters)
        for word in ("abcde", "abcdef")
        for letters in permutations(word)
    ]
    occurrences = anagrams + random_words("abcdefÁ語\U0001f600", [1, 2, 3, 5], 900, 1)
    config = VariantConfig(
        min_length=1, min_count=1, task_words=200, sample_words=sample_words
    )
    assert_same_rows(
        run_group_spellings(spark, occurrences, config),
        brute_force_groups(occurrences, config),
    )


@pytest.mark.parametrize("extra", [0, 1])
@pytest.mark.parametrize(
    "alphabet", ["ab", "abcde", "".join(map(chr, range(0x4E00, 0x4F00)))]
)
def test_finds_each_one_edit_pair_exactly_once(alphabet, extra):
    length = {2: 40, 5: 5, 256: 3}[len(alphabet)]
    rng = random.Random(2)
    words = sorted(set(random_words(alphabet, [length], 300, 3)))
    edit_positions = ((word, rng.randrange(length)) for word in words)
    probes = [
        word[:pos] + rng.choice(alphabet) + word[pos + 1 - extra :]
        for word, pos in edit_positions
    ]
    code_points = to_code_point_matrix(
        pa.array(probes), length + extra
    ), to_code_point_matrix(pa.array(words), length)
    assert sorted(
        pair for batch in find_one_edit_pairs(*code_points) for pair in zip(*batch)
    ) == [
        (probe_idx, word_idx)
        for probe_idx, probe in enumerate(probes)
        for word_idx, word in enumerate(words)
        if is_spelling_variant(probe, word)
    ]


def test_range_search_returns_exactly_the_letter_counts_within_l1_distance_two():
    words = random_words("abcdefgh", [6], 400, 4)
    code_points = to_code_point_matrix(pa.array(words), 6)
    vectors = ThresholdEncoder.fit([code_points]).vectors(code_points)
    tree = KdTree.build(vectors)
    leaves = tree.leaves_of(vectors)
    letter_counts = list(map(Counter, words))
    assert {pair for batch in tree.search(vectors, 1) for pair in zip(*batch)} == {
        (probe_idx, leaf)
        for probe_idx, probe_counts in enumerate(letter_counts)
        for leaf_counts, leaf in zip(letter_counts, leaves)
        if (probe_counts - leaf_counts).total() + (leaf_counts - probe_counts).total()
        <= 2
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        group_spellings(extract_words(made_up.table(spark, "documents", []))).collect()
        == []
    )
