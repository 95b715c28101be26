"""Parses formatted windows back into turns and computes a digest per conversation."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa

from isobeat.llm.kernels.chat_windows import WINDOW_FIELDS, ChatTemplate

MAX_BUFFERED_WINDOWS = 256
ROWS_PER_BATCH = 1000
DIGEST_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
WINDOW_OR_DIGEST_FIELDS = WINDOW_FIELDS.append(pa.field("digest", DIGEST_TYPE))

Batches = Iterator[pa.RecordBatch]


def digest_adjacent(batches: Batches, template: ChatTemplate) -> Batches:
    """Replace a conversation's windows with its ``digest`` if all are adjacent and fit the buffer."""

    def digest_if_complete(
        conv_id: int | None, group: Iterator[dict]
    ) -> Iterator[dict]:
        buffer = sorted(
            islice(group, MAX_BUFFERED_WINDOWS), key=itemgetter("first_turn")
        )
        if (
            sum(window["new_turns"] for window in buffer)
            == buffer[0]["conversation_turns"]
        ):
            buffer = [_compute_digest(conv_id, buffer, template)]
        return chain(buffer, group)

    groups = groupby(_rows(batches), itemgetter("conv_id"))
    return _to_record_batches(
        row for conv_id, group in groups for row in digest_if_complete(conv_id, group)
    )


def digest_sorted(batches: Batches, template: ChatTemplate) -> Batches:
    """Digest the remaining windows, which must be sorted, and pass existing digests through."""

    def iter_digests() -> Iterator[dict]:
        groups = groupby(
            _rows(batches), lambda row: (row["conv_id"], row["digest"] is not None)
        )
        for (conv_id, has_digest), group in groups:
            yield from (
                group if has_digest else [_compute_digest(conv_id, group, template)]
            )

    return _to_record_batches(iter_digests())


def _compute_digest(
    conv_id: int | None, windows: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        formatted = window["text"]
        for role, text in template.parse(formatted)[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(formatted)
        n_windows += 1
    digest = {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_windows": n_windows,
    }
    return {"conv_id": conv_id, "digest": digest}


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(rows: Iterable[dict]) -> Batches:
    for batch_rows in batched(rows, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch_rows, WINDOW_OR_DIGEST_FIELDS)
