"""Test spelling variant grouping and the FM-index. All words and misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isobeat.llm.kernels.fm_index import LEFT, RIGHT, WordIndex
from isobeat.llm.kernels.near_words import find_near_pairs
from isobeat.llm.spelling import (
    _build_blocking_keys,
    count_vocabulary,
    group_variants,
    extract_word_occurrences,
)
from tests.llm.brute_force import find_edit_neighbours, find_spelling_variants
from tests.llm.odd_corpus import EDGE_CASE_ROWS, documents, lowercase_ascii
from tests.support import collect_rows, create_df

WORDS = st.sets(st.text("abé😀", min_size=1, max_size=6), min_size=1, max_size=60).map(
    sorted
)


def vocabulary(spark, rows):
    return create_df(spark, rows, "word string, n long")


@settings(max_examples=100, deadline=None)
@given(WORDS, st.lists(st.sampled_from([LEFT, RIGHT]), max_size=8), st.randoms())
def test_bidirectional_search_updates_forward_and_reverse_ranges(
    words, directions, rng
):
    index = WordIndex(pa.array(words))
    cyclic_text = index.text[:-1].tolist()
    low = high = rng.randrange(len(cyclic_text))
    search = index.begin(np.array([low]))
    for direction in directions:
        position = low - 1 if direction == LEFT else high
        if 0 <= position < len(cyclic_text):
            search = index.extend(
                search._replace(place=np.array([position])), direction
            )
            low = min(low, position)
            high = max(high, position + 1)
        for step, rank in ((1, search.rank), (-1, search.mirrored_rank)):
            pattern, doubled = cyclic_text[low:high][::step], 2 * cyclic_text[::step]
            prefixes = [
                doubled[start : start + len(pattern)]
                for start in range(len(cyclic_text))
            ]
            assert rank[0] == sum(prefix < pattern for prefix in prefixes)
            assert search.size[0] == prefixes.count(pattern)


@settings(max_examples=300, deadline=None)
@given(WORDS)
def test_search_schemes_find_each_edit_neighbour_once(words):
    index = WordIndex(pa.array(words))
    word_ids = np.arange(len(words))
    middle = index.lengths // 2
    low = np.append(0 * middle, middle)
    high = np.append(middle, index.lengths)
    batches = find_near_pairs(
        index, np.tile(word_ids, 2)[low < high], low[low < high], high[low < high]
    )
    actual = [(words[i], words[j]) for batch in batches for i, j in zip(*batch)]
    expected = [
        (word, neighbour)
        for word, neighbours in find_edit_neighbours(words).items()
        for neighbour in neighbours
    ]
    assert sorted(actual) == sorted(expected)


def test_canonical_form_tie_breaking_dominance_and_root_resolution(spark):
    chain = [("weather"[:size], 2 * 10**size) for size in range(2, 8)]
    rows = [
        *chain,
        ("calour", 2),
        ("colour", 20),
        ("célour", 20),
        ("flood", 19),
        ("floods", 2),
    ]
    actual = {
        row[0]: row[1:] for row in group_variants(vocabulary(spark, rows)).collect()
    }
    assert actual["we"] == ("wea", "weather", 200, 1, 2000)
    assert actual["weather"] == (None, "weather", 2 * 10**7, 1, None)
    assert actual["calour"] == ("colour", "colour", 2, 2, 20)
    assert actual["floods"] == (None, "floods", 2, 1, None)
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(vocabulary(spark, rows), dominance=1)


def test_splits_skewed_blocks_without_losing_or_duplicating_pairs(
    spark, nothing_is_small
):
    rng = random.Random(0)
    affixes = [
        "".join(chars) for size in (3, 4, 5) for chars in product("abé", repeat=size)
    ]
    words = [
        *(f"sharedstart{affix}" for affix in affixes),
        *(f"{affix}sharedend" for affix in affixes),
    ]
    counts = {word: rng.choice([2, 2, 20, 200, 5000]) for word in words}
    vocab_df = vocabulary(spark, counts.items())
    blocking_keys, row_count = _build_blocking_keys(vocab_df, 40)
    block_sizes = [
        row["count"] for row in blocking_keys.groupBy("key").count().collect()
    ]
    assert max(block_sizes) <= 40 and sum(block_sizes) == row_count
    assert collect_rows(
        group_variants(vocab_df, rows_per_index=40)
    ) == find_spelling_variants(counts)


def test_handles_edge_case_vocabulary_rows(spark):
    long_word = "ab" * 1500
    rows = [(None, 5), ("", 5), ("a", None), ("b", 1), ("b", 2), ("bb", 30)]
    rows += [(long_word, 1), (long_word[1:], 1)]
    vocab_df = vocabulary(spark, rows).selectExpr(
        "*", "1 AS key", "2 AS form", "3 AS length"
    )
    assert collect_rows(group_variants(vocab_df)) == find_spelling_variants(
        {"b": 3, "bb": 30, long_word: 1, long_word[1:]: 1}
    )


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = documents(
        spark, [(1, "ÉLÉPHANT éléphant, shorts;Twice×7timesĀabcdefg", None)]
    )
    words = collect_rows(extract_word_occurrences(docs, min_length=6), "word")
    assert words == [
        ("abcdefg",),
        ("shorts",),
        ("twice×",),
        ("ÉlÉphant",),
        ("éléphant",),
    ]


def test_handles_edge_case_documents_and_empty_input(odd_docs, no_docs):
    actual = group_variants(
        count_vocabulary(extract_word_occurrences(odd_docs.union(odd_docs)))
    )
    words = (
        word
        for _, text, _ in 2 * EDGE_CASE_ROWS
        for word in re.findall("[a-zÀ-ÿ]{7,}", lowercase_ascii(text))
    )
    assert collect_rows(actual) == [
        (w, None, w, n, 0, None) for w, n in sorted(Counter(words).items())
    ]
    assert (
        group_variants(count_vocabulary(extract_word_occurrences(no_docs))).count() == 0
    )
