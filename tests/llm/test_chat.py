"""Test that chat windows respect the token budget and preserve every turn. Turns are synthetic."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit
from tokenizers import Tokenizer

from isobeat.llm.chat import format_conversations, digest_conversations
from isobeat.llm.kernels.chat_windows import ChatTemplate, WindowRules
from isobeat.llm.queries import read_table
from isobeat.storage.scratch import materialize
from tests.llm.brute_force import build_chat_windows
from tests.llm.odd_corpus import LONG_TEXT, generate_text
from tests.support import collect_rows, count_shuffled_rows, create_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = [
    "<s>",
    "</s>",
    "[SEP]",
    "[INST]",
    "[/INST]",
    "<",
    "/s>",
    "[",
    "\\",
    "\n",
    "é😀",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def compute_expected_digests(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        expected[conv_id] = (len(turns), hashes[0], len(loss_text), hashes[1])
    return expected


def digests(windows):
    return {row[0]: tuple(row[1:5]) for row in digest_conversations(windows).collect()}


@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_template_escapes_markers_in_role_and_text(turns):
    formatted = "".join(piece for turn in turns for piece in TEMPLATE.pieces(*turn))
    assert TEMPLATE.parse(formatted) == turns
    assert formatted.count("<s>") == formatted.count("</s>") == len(turns)
    assert "[INST]" not in formatted and "[/INST]" not in formatted


def test_template_rejects_unparseable_markers():
    for marker in ("#", "##", "\\n"):
        with pytest.raises(ValueError):
            ChatTemplate(turn_end=marker)


def test_sample_conversations_round_trip(spark, sample_dir, sample_rows):
    windows = format_conversations(read_table(spark, sample_dir, "conversations"))
    rows = [tuple(row.values()) for row in sample_rows("conversations")]
    assert digests(windows) == compute_expected_digests(rows)
    assert windows.filter("repeated_turns > 0").count() > 0


@pytest.mark.parametrize("section_turns", [256, 7])
def test_windows_fit_budget_and_include_system_turn_and_history(spark, section_turns):
    rng = random.Random(5)
    turns = [("system", "be brief")]
    for index, role in enumerate(["user", "assistant"] * 30):
        turns.append((role, f"t{index} {generate_text(index, rng.randrange(9))}"))
    rows = [(1, 10 * n, *turn) for n, turn in enumerate(turns)]
    rules = WindowRules(budget=160, history_turns=2)
    windows = format_conversations(
        create_df(spark, rows, TURN_SCHEMA), rules, section_turns=section_turns
    )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )

    start = 0
    for window in windows.orderBy("first_turn").collect():
        new_turns = turns[start : start + window.new_turns]
        context = [turns[0], *turns[max(1, start - 2) : start]] if start else []
        assert (window.first_turn, window.repeated_turns) == (start, len(context))
        assert TEMPLATE.parse(window.text) == context + new_turns
        assert (
            len(window.token_ids) <= 160
            and tokenizer.decode(window.token_ids) == window.text
        )
        targets = [
            token
            for token, in_loss in zip(window.token_ids, window.loss_mask)
            if in_loss
        ]
        assert tokenizer.decode(targets) == "".join(
            t for role, t in new_turns if role == "assistant"
        )
        start += window.new_turns
    assert start == len(turns)
    assert digests(windows) == compute_expected_digests(rows)


@pytest.mark.parametrize(
    ("budget", "history", "section_turns"), [(90, 5, 4), (8192, 2, 256)]
)
def test_long_conversation_windows_match_reference(
    spark, budget, history, section_turns
):
    rng = random.Random(budget)
    roles = ["user", "assistant", "assistant", "user", "system"]
    random_turns = [
        (rng.choice(roles), generate_text(n, rng.choice([0, 2, 5, 30])))
        for n in range(1000)
    ]
    conversations = {
        1: [("system", "be brief"), *random_turns],
        None: [("user", "hi"), *random_turns[:256]],
    }
    rows = [
        (key, n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rules = WindowRules(budget, history)
    windows = format_conversations(
        create_df(spark, rows, TURN_SCHEMA), rules, section_turns=section_turns
    )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )

    expected = []
    for key in (None, 1):
        pieces = [TEMPLATE.pieces(*turn) for turn in conversations[key]]
        token_counts = [
            sum(len(tokenizer.encode(piece)) for piece in turn) for turn in pieces
        ]
        for turn_indices in build_chat_windows(
            [role for role, _ in conversations[key]], token_counts, budget, history
        ):
            expected.append(
                "".join(piece for turn in turn_indices for piece in pieces[turn])
            )
    windows = materialize(windows)
    assert [
        row[2] for row in collect_rows(windows, "conv_id", "first_turn", "text")
    ] == expected
    assert sum(
        row.formatted_chars for row in digest_conversations(windows).collect()
    ) == len("".join(expected))


def test_over_budget_system_turn_is_not_repeated_per_turn(spark):
    turns = [
        ("system", generate_text(0, 2500)),
        *[("user", "and then?"), ("assistant", "more")] * 100,
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    (window,) = format_conversations(create_df(spark, rows, TURN_SCHEMA)).collect()
    assert window.over_budget and TEMPLATE.parse(window.text) == turns


def test_drops_history_instead_of_truncating_turns(spark):
    texts = ["a " * 30, "b " * 70, "c " * 500, "d"]
    rows = [(1, n, "assistant", text) for n, text in enumerate(texts)]
    rules = WindowRules(budget=100, loss_on_turn_end=True)
    windows = format_conversations(create_df(spark, rows, TURN_SCHEMA), rules)
    actual = collect_rows(windows, "first_turn", "repeated_turns", "over_budget")
    assert actual == [(0, 0, False), (1, 0, False), (2, 0, True), (3, 0, False)]
    assert all(window.loss_mask[-1] for window in windows.collect())


@pytest.mark.parametrize("section_turns", [256, 3])
def test_edge_case_turns_round_trip(spark, section_turns):
    rows = [
        (None, 0, "user", "no id"),
        (None, None, None, None),
        (1, 0, "system", None),
    ]
    rows += [
        (2, 1, "assistant", "b"),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "a"),
    ]
    rows += [
        (2, None, "assistant", "\\</s>"),
        (2, 2, "system", "late"),
        (2, 3, "</s>", ""),
    ]
    rows += [
        (2, 4, "assistant", None),
        (3, 0, "system", LONG_TEXT),
        (3, 1, "assistant", "😀"),
    ]
    extra_columns = dict.fromkeys(["count", "section", "place", "turns"], lit("mine"))
    turns_df = create_df(spark, rows, TURN_SCHEMA).withColumns(extra_columns)
    windows = format_conversations(
        turns_df, WindowRules(budget=40), section_turns=section_turns
    )
    assert digests(windows) == compute_expected_digests(rows)


def test_digest_shuffles_only_non_contiguous_windows(spark):
    rows = [
        (conv_id, n, "assistant", generate_text(n, 8))
        for conv_id in range(5)
        for n in range(12)
    ]
    windows = materialize(
        format_conversations(create_df(spark, rows, TURN_SCHEMA), WindowRules(1))
    )
    assert (
        windows.count() == 60
        and count_shuffled_rows(digest_conversations(windows)) == 5
    )
    repartitioned_df = windows.repartition(3, "first_turn").sortWithinPartitions(
        desc("first_turn")
    )
    reversed_df = windows.coalesce(1).sortWithinPartitions(
        "conv_id", desc("first_turn")
    )
    assert (
        digests(repartitioned_df)
        == digests(reversed_df)
        == compute_expected_digests(rows)
    )


def test_empty_input_produces_no_windows(spark):
    assert digests(format_conversations(create_df(spark, [], TURN_SCHEMA))) == {}
