"""Test that token files round-trip the exact tokenizer output for each full text."""

import json
import os
import struct
import zlib
from itertools import accumulate, chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from isobeat.llm.kernels.tokens import Encoder
from isobeat.llm.queries import token_file_digests
from isobeat.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.odd_corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import get_physical_plan, collect_rows, setting

EDGE_CASE_CHARS = [*" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'.,!?a1é世😀\x00"]
EDGE_CASE_CHARS += ["'s", "'ll", "  ", " a", "<|endoftext|>"]


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def with_space_merges(definition):
    """Add whitespace merges, as used by code tokenizers, to a byte-level tokenizer definition."""
    config = json.loads(definition) | {"added_tokens": []}
    model = config["model"]
    for pair in (["Ġ", "Ġ"], ["Ġ", "Ċ"], ["Ċ", "Ġ"], ["ĠĠ", "Ġ"], ["Âł", "Ġ"]):
        model["vocab"].setdefault("".join(pair), len(model["vocab"]))
        model["merges"].append(
            " ".join(pair) if isinstance(model["merges"][0], str) else pair
        )
    return json.dumps(config)


@pytest.mark.parametrize(
    ("name", "change"),
    [("byte_bpe_50k", str), ("byte_bpe_50k", with_space_merges), ("word_bpe_49k", str)],
)
def test_chunked_encoding_matches_full_text_encoding(name, change, monkeypatch):
    monkeypatch.setattr("isobeat.llm.kernels.tokens.CACHE_BYTES", 500)
    definition = change(read_tokenizer_definition(f"{name}.json"))
    encoder = Encoder(definition, False)
    reference = Tokenizer.from_str(definition)
    whitespace_texts = st.text(" \na.", max_size=6)

    @settings(max_examples=1000, deadline=None)
    @example(["a\n\n", "b  ", "c\n", "\n", "<|endoftext|>"])
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join)
            | whitespace_texts
            | st.text()
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_token_file_digests_match_tokenizer_output(
    spark, sample_dir, sample_rows, encode
):
    docs = sorted(
        (row["doc_id"], encode(row["text"])) for row in sample_rows("documents")
    )
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(docs, starts)
    ]
    assert collect_rows(token_file_digests(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "encoding, name", [("dictionary", "DICTIONARY"), ("delta", "DELTA_BIN")]
)
def test_files_are_sorted_indexed_and_support_range_reads(
    spark, tmp_path, encode, encoding, name
):
    rows = [(n, generate_text(n, 300), "a") for n in range(800)]
    path = str(tmp_path)
    layout = TokenFileLayout(encoding, row_group_bytes=40_000, page_bytes=8000)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_token_files(documents(spark, rows[::-1]), path, 0, layout=layout)

    files = [pq.ParquetFile(file) for file in sorted(tmp_path.glob("tokens/*.parquet"))]
    stream = [token for _, text, _ in rows for token in encode(text)]
    stored = pa.concat_tables(file.read() for file in files)["token_ids"]
    assert len(files) > 1 and stored.combine_chunks().flatten().to_pylist() == stream
    assert sum(file.num_row_groups for file in files) > len(files)
    column_meta = (
        files[0].metadata.row_group(0).column(files[0].metadata.num_columns - 1)
    )
    assert (
        name in " ".join(column_meta.encodings)
        and column_meta.has_offset_index
        and column_meta.has_column_index
    )

    for start, stop in [
        (0, 1),
        (777, 200_001),
        (len(stream) - 5, len(stream) + 5),
        (9, 9),
    ]:
        chunks = collect_rows(
            read_token_range(spark, path, start, stop), "start", "token_ids"
        )
        assert list(chain.from_iterable(ids for _, ids in chunks)) == stream[start:stop]
    with setting(spark, "spark.sql.maxMetadataStringLength", "999"):
        assert "GreaterThan(part_end,777)" in get_physical_plan(
            read_token_range(spark, path, 777, 800)
        )
        assert "token_ids" not in get_physical_plan(
            read_token_files(spark, path).select("source", "start")
        )


def test_writes_all_edge_case_rows(spark, odd_docs, tmp_path, encode):
    write_token_files(odd_docs, str(tmp_path), 0)
    stored = read_token_files(spark, str(tmp_path))
    starts, doc_ids, token_lists = zip(
        *collect_rows(stored, "start", "doc_id", "token_ids")
    )
    assert starts == tuple(accumulate(map(len, token_lists[:-1]), initial=0))
    assert [(doc_id,) for doc_id in doc_ids] == collect_rows(odd_docs, "doc_id")
    assert sorted(token_lists) == sorted(encode(text) for _, text, _ in EDGE_CASE_ROWS)
    assert_extra_columns_preserved(stored, ["part", "start", "token_ids"])


def test_empty_input_writes_readable_files(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), 0)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert read_token_range(spark, str(tmp_path), 0, 10).count() == 0
