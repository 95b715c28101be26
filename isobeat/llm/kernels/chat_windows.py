"""A reversible chat template and routines that split conversations into context windows."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, batched, groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa

from isobeat.llm.kernels.ragged import lengths_to_bounds, concat_ranges, to_lists
from isobeat.llm.kernels.tokens import Encoder

SYSTEM, ASSISTANT = "system", "assistant"
PIECES_PER_TURN = 3
SECTIONS_PER_BATCH = 10_000
SECTION_FIELDS = pa.schema(
    dict.fromkeys(("conv_id", "since", "first_turn", "stop"), pa.int64())
)
WINDOW_FIELDS = pa.schema(
    {
        "conv_id": pa.int64(),
        "conversation_turns": pa.int64(),
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "new_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash
    is inserted after the first character of each marker and ``reserved`` string.
    """

    turn_start: str = "<s>"
    role_end: str = "[SEP]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        markers = (self.turn_start, self.role_end, self.turn_end)
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for left, right in product(markers, repeat=2):
            if any(right.startswith(left[offset:]) for offset in range(1, len(left))):
                raise ValueError(
                    f"the end of {left!r} can be taken for the start of {right!r}"
                )

    @cached_property
    def _unsafe(self) -> re.Pattern:
        controls = (self.turn_start, self.role_end, self.turn_end, *self.reserved)
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in controls
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Escape all control strings and backslashes in ``text``."""
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return re.sub(r"\\(\\?)", r"\1", text)

    def pieces(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the header, escaped text and end marker of a turn."""
        return (
            self.turn_start + self.escape(role) + self.role_end,
            self.escape(text),
            self.turn_end,
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted window into one ``(role, text)`` pair per turn."""
        turns = formatted.split(self.turn_end)[:-1]
        pairs = (
            turn.removeprefix(self.turn_start).split(self.role_end) for turn in turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in pairs]


@dataclass(frozen=True)
class WindowRules:
    """A window's token budget, history turn limit, and whether the loss covers ``turn_end``."""

    budget: int = 1024
    history_turns: int = 2
    loss_on_turn_end: bool = False


def plan_windows(
    offsets: Sequence[int],
    is_assistant: Sequence[bool],
    start: int,
    n_pinned: int,
    rules: WindowRules,
) -> Iterator[tuple[int, int, int]]:
    """Yield each window's first history turn, first new turn and exclusive end turn.

    ``offsets`` holds the prefix sums of per-turn token counts, ``is_assistant`` marks assistant
    turns, ``start`` is the first unassigned turn, and the first ``n_pinned`` turns appear in every
    window. A window never ends between a prompt and its response. History uses at most half of the
    capacity, and is truncated to fit the first new turn and its response.
    """
    n_turns = len(offsets) - 1
    capacity = rules.budget - offsets[n_pinned]
    if 4 * capacity < rules.budget:
        capacity = offsets[n_pinned]

    def splits_exchange(turn: int) -> bool:
        return turn < n_turns and is_assistant[turn] and not is_assistant[turn - 1]

    while True:
        stop = min(start + 1, n_turns)
        stop += splits_exchange(stop)
        earliest = bisect_left(
            offsets, max(offsets[start] - capacity // 2, offsets[stop] - capacity)
        )
        history_start = min(start, max(n_pinned, start - rules.history_turns, earliest))
        max_stop = bisect_right(offsets, offsets[history_start] + capacity) - 1
        stop = max(stop, max_stop - splits_exchange(max_stop))
        yield history_start, start, stop
        if stop == n_turns:
            return
        start = stop


def plan_sections(
    batches: Iterator[pa.RecordBatch], rules: WindowRules
) -> Iterator[pa.RecordBatch]:
    """Split long conversations at window boundaries into sections to format independently.

    Input rows must be sorted, each holding the ``sizes`` of a chunk of turns. Only turns of the
    current window stay buffered. A section covers turns ``[since, stop)``, including its history.
    """
    chunks = (row.as_py() for batch in batches for row in batch.to_struct_array())
    conversations = groupby(chunks, itemgetter("conv_id"))
    sections = (
        {"conv_id": conv_id, **section}
        for conv_id, conv_chunks in conversations
        for section in _split_conversation(
            (chunk["sizes"] for chunk in conv_chunks), rules
        )
    )
    for batch_rows in batched(sections, SECTIONS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch_rows, SECTION_FIELDS)


def _split_conversation(
    chunks: Iterator[list[dict]], rules: WindowRules
) -> Iterator[dict]:
    buffer = next(chunks)
    n_pinned = int(buffer[0]["is_system"])
    start, first_turn = n_pinned, 0

    def make_section(stop: int) -> dict:
        history_start = (
            max(n_pinned, first_turn - rules.history_turns) if first_turn else 0
        )
        return {"since": history_start, "first_turn": first_turn, "stop": stop}

    for chunk in chunks:
        buffer += chunk
        offsets = list(accumulate((turn["tokens"] for turn in buffer), initial=0))
        *completed, _ = plan_windows(
            offsets, [turn["is_answer"] for turn in buffer], start, n_pinned, rules
        )
        if completed:
            stop = completed[-1][2]
            yield make_section(buffer[stop]["place"])
            first_turn, keep_from = buffer[stop]["place"], max(
                n_pinned, stop - rules.history_turns
            )
            buffer, start = (
                buffer[:n_pinned] + buffer[keep_from:],
                n_pinned + stop - keep_from,
            )
    yield make_section(buffer[-1]["place"] + 1)


def encode_turns(
    turns: list[dict], encoder: Encoder, template: ChatTemplate
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the turns' formatted pieces, their flat token ids and each piece's token offsets."""
    pieces = [
        piece for turn in turns for piece in template.pieces(turn["role"], turn["text"])
    ]
    return pieces, *encoder.encode(pa.array(pieces, pa.large_string()))


def format_sections(
    sections: list[dict], encoder: Encoder, template: ChatTemplate, rules: WindowRules
) -> pa.RecordBatch:
    """Format sections as windows. The first ``context`` turns of each are from earlier sections."""
    turns = [turn for section in sections for turn in section["turns"]]
    pieces, token_ids, piece_bounds = encode_turns(turns, encoder, template)
    turn_bounds = piece_bounds[::PIECES_PER_TURN].tolist()

    windows = []
    all_piece_ids = []
    all_loss_flags = []
    piece_counts = []
    section_start = 0
    for section in sections:
        offsets = turn_bounds[section_start : section_start + len(section["turns"]) + 1]
        for repeated, new in _section_windows(
            section, [pos - offsets[0] for pos in offsets], rules
        ):
            piece_ids, loss_flags = [], []
            for turn in (*repeated, *new):
                first_piece = PIECES_PER_TURN * (section_start + turn)
                is_target = (
                    turn in new and turns[section_start + turn]["role"] == ASSISTANT
                )
                piece_ids += range(first_piece, first_piece + PIECES_PER_TURN)
                loss_flags += (False, is_target, is_target and rules.loss_on_turn_end)
            texts = [pieces[piece_id] for piece_id in piece_ids]
            windows.append(
                {
                    "conv_id": section["conv_id"],
                    "conversation_turns": section["conversation_turns"],
                    "first_turn": section["first_turn"]
                    + new.start
                    - section["context"],
                    "repeated_turns": len(repeated),
                    "new_turns": len(new),
                    "text": "".join(texts),
                    "loss_spans": list(_iter_loss_spans(texts, loss_flags)),
                }
            )
            all_piece_ids += piece_ids
            all_loss_flags += loss_flags
            piece_counts.append(len(piece_ids))
        section_start += len(section["turns"])

    lengths = np.diff(piece_bounds)[all_piece_ids]
    bounds = lengths_to_bounds(lengths)[lengths_to_bounds(np.array(piece_counts))]
    window_token_ids = token_ids[concat_ranges(piece_bounds[all_piece_ids], lengths)]
    return (
        pa.RecordBatch.from_pylist(windows, WINDOW_FIELDS)
        .append_column("token_ids", to_lists(window_token_ids, bounds))
        .append_column(
            "loss_mask", to_lists(np.repeat(all_loss_flags, lengths), bounds)
        )
    )


def _section_windows(
    section: dict, offsets: list[int], rules: WindowRules
) -> Iterator[tuple[list[int], range]]:
    """Yield each window's repeated and new turns. The system turn is new only in the first."""
    n_pinned = int(section["has_system"])
    is_first_window = section["first_turn"] == 0
    first_new = max(section["context"], n_pinned)
    is_assistant = [turn["role"] == ASSISTANT for turn in section["turns"]]
    for history_start, start, stop in plan_windows(
        offsets, is_assistant, first_new, n_pinned, rules
    ):
        if is_first_window:
            yield [], range(stop)
        else:
            yield [*range(n_pinned), *range(history_start, start)], range(start, stop)
        is_first_window = False


def _iter_loss_spans(texts: list[str], loss_flags: list[bool]) -> Iterator[dict]:
    start = 0
    for text, is_target in zip(texts, loss_flags, strict=True):
        if is_target and text:
            yield {"start": start, "end": start + len(text)}
        start += len(text)
