"""Formats conversations as training windows within a token budget, with a loss mask."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from isobeat.llm.distributed import look_up, running_totals
from isobeat.llm.kernels.chat_digests import digest_adjacent, digest_sorted
from isobeat.llm.kernels.chat_windows import (
    ASSISTANT,
    PIECES_PER_TURN,
    SYSTEM,
    WINDOW_FIELDS,
    ChatTemplate,
    WindowRules,
    encode_turns,
    format_sections,
    plan_sections,
)
from isobeat.llm.kernels.ragged import lengths_to_bounds, iter_chunks
from isobeat.llm.kernels.words import CHUNK_BYTES, iter_text_chunks
from isobeat.llm.text import text_or_empty
from isobeat.llm.tokenizer import make_encoder_factory
from isobeat.operators.joins import join_null_safe
from isobeat.storage.scratch import materialize

SECTION_TURNS = 256
SECTION_SCHEMA = "conv_id long, since long, first_turn long, stop long"
TEXT_SCHEMA = (
    "conv_id long, conversation_turns long, first_turn long, repeated_turns int, new_turns int, "
    "text string, loss_spans array<struct<start: long, end: long>>"
)
WINDOW_SCHEMA = f"{TEXT_SCHEMA}, token_ids array<int>, loss_mask array<boolean>"
DIGEST_SCHEMA = (
    f"{TEXT_SCHEMA}, digest struct<n_turns: long, turns_sha256: string, loss_chars: long, "
    "loss_sha256: string, formatted_chars: long, n_windows: long>"
)


def format_conversations(
    turns: DataFrame,
    rules: WindowRules = WindowRules(),
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str | None = None,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    A window starts with ``repeated_turns`` of context: the opening system turn, if any, and the
    last few preceding turns. As many ``new_turns`` as fit the budget follow, starting at 0-based
    index ``first_turn`` out of ``conversation_turns``. Every turn is new exactly once, and only new
    assistant texts are training targets: ``loss_spans`` holds their code point offsets in ``text``,
    and ``loss_mask`` marks them in ``token_ids``. Turns are never truncated, and a response is
    never separated from its prompt. If the pair does not fit even without history, its window is
    flagged ``over_budget``. If a system turn leaves less than a quarter of the budget, the other
    turns are allowed as many tokens as it has, so its copies do not dominate the output.

    A null role or text is treated as empty. Rows are ordered by ``turn`` (nulls last), role and
    text; duplicate rows are separate turns. Rows with a null id form one conversation. Other
    columns are ignored, and empty input gives no windows.

    A conversation longer than ``section_turns`` is planned from per-turn token counts only, then
    formatted across tasks in sections of about that many turns. This does not change its windows.
    """
    get_encoder = make_encoder_factory(
        turns.sparkSession, tokenizer_file, special_as_text=True
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(
                lengths_to_bounds(batch["bytes"].to_numpy()), CHUNK_BYTES
            ):
                yield format_sections(
                    batch[chunk].to_pylist(), get_encoder(), template, rules
                )

    def count_tokens(turns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(turns.field("text"))
        encoded = (
            encode_turns(turns[chunk].to_pylist(), get_encoder(), template)
            for chunk in chunks
        )
        return pa.array(
            np.hstack([np.diff(bounds[::PIECES_PER_TURN]) for *_, bounds in encoded])
        )

    sort_keys = isnull("turn").alias("unnumbered"), "turn"
    turn = struct(
        *sort_keys, text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    rows = turns.select(col("conv_id").cast("long"), turn.alias("turn"))
    sections = (
        _assign_sections(rows, arrow_udf(count_tokens, "long"), rules, section_turns)
        .groupBy("conv_id", "first_turn")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            coalesce(F.max("count"), count("*")).alias("conversation_turns"),
            count_if("is_context").alias("context"),
            bool_or("may_open").alias("opens"),
            F.sum(octet_length("turn.text") + octet_length("turn.role") + 1).alias(
                "bytes"
            ),
        )
        .withColumn("has_system", col("opens") & (col("turns")[0]["role"] == SYSTEM))
    )
    windows = sections.mapInArrow(format_batches, WINDOW_SCHEMA)
    return windows.withColumn("over_budget", size("token_ids") > rules.budget)


def digest_conversations(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted windows and compute digests of each conversation's turns and loss targets.

    Returns one row per conversation. ``turns_sha256`` hashes the role, newline, text and newline of
    each new turn. ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans.
    They match the digests of the input if nothing was dropped or duplicated.

    Windows may arrive in any order. A conversation whose windows are still contiguous is digested
    map-side, so its text is not shuffled. Partial SHA-256 digests cannot be merged, so any other
    conversation is streamed through a single task, which holds only the running digests.
    """
    texts = windows.select(WINDOW_FIELDS.names)
    reduced = texts.mapInArrow(
        partial(digest_adjacent, template=template), DIGEST_SCHEMA
    )
    ordered = reduced.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    digests = ordered.mapInArrow(
        partial(digest_sorted, template=template), DIGEST_SCHEMA
    )
    return digests.select("conv_id", "digest.*")


def _assign_sections(
    turns: DataFrame,
    count_tokens: Callable[[str], Column],
    rules: WindowRules,
    section_turns: int,
) -> DataFrame:
    """Tag each turn with its section's ``first_turn``, and copy context turns to later sections.

    ``may_open`` is set where the section's first turn is the first of the conversation. ``count``
    is the conversation's number of turns if that exceeds ``section_turns``, and null otherwise.
    """
    turn_counts = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > section_turns)
    )
    zero = lit(0).cast("long")
    turn_idx = col("place")
    single_section_cols = {
        "first_turn": zero,
        "is_context": lit(False),
        "may_open": lit(True),
    }
    if turn_counts.isEmpty():
        return turns.withColumns(
            single_section_cols | {"count": lit(None).cast("long")}
        )

    with_counts = look_up(turns, turn_counts, "conv_id", how="left")
    short_convs = with_counts.filter(isnull("count")).withColumns(single_section_cols)
    long_convs = with_counts.filter(isnotnull("count"))
    indexed_turns = running_totals(long_convs, ["conv_id"], ["turn"], place=lit(1))
    indexed_turns = materialize(
        indexed_turns.withColumn("chunk", expr(f"place div {section_turns}"))
    )
    sections = materialize(_plan_sections(indexed_turns, count_tokens, rules))

    chunks = expr(
        f"explode(sequence(since div {section_turns}, (stop - 1) div {section_turns}))"
    )
    section_chunks = sections.withColumn("chunk", chunks).hint("merge")
    candidates = join_null_safe(indexed_turns, section_chunks, "conv_id", "chunk")
    system_turns = indexed_turns.filter((turn_idx == 0) & (col("turn.role") == SYSTEM))
    system_context = look_up(
        sections.filter("first_turn > 0"), system_turns, "conv_id", has_text=True
    )
    assigned = candidates.filter("since <= place AND place < stop").unionByName(
        system_context
    )
    assigned = assigned.withColumns(
        {"is_context": turn_idx < col("first_turn"), "may_open": turn_idx == 0}
    )
    return short_convs.unionByName(assigned.select(short_convs.columns))


def _plan_sections(
    indexed_turns: DataFrame, count_tokens: Callable[[str], Column], rules: WindowRules
) -> DataFrame:
    """Compute section boundaries from per-turn token counts.

    Each window starts where the previous one ended, so each conversation is processed in order.
    """
    role = col("turn.role")
    role_flags = (role == SYSTEM).alias("is_system"), (role == ASSISTANT).alias(
        "is_answer"
    )
    return (
        indexed_turns.withColumn(
            "size", struct("place", count_tokens("turn").alias("tokens"), *role_flags)
        )
        .groupBy("conv_id", "chunk")
        .agg(sort_array(collect_list("size")).alias("sizes"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "chunk")
        .mapInArrow(partial(plan_sections, rules=rules), SECTION_SCHEMA)
    )
