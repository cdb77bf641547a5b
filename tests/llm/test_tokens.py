"""Test per-word encoding, sequence packing and the token store against the tokenizer library's full-text output."""

from __future__ import annotations

import json
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from gelsieve.llm import tokenizing
from gelsieve.llm.packing import SequencePacker, Piece, pack_documents, unpack_pieces
from gelsieve.llm.token_files import ParquetLayout, TokenStore, write_token_store
from gelsieve.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\v\f\x1c\x85\xa0  　aZéÉß×÷µİΣς漢7²'.,-̸́<=",
    "  ",
    "'s",
    "'ll",
    "the",
]

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, "a <|endoftext|> b", generate_text(0, 30_000)]),
    *((100 + seed, generate_text(seed, seed % 90)) for seed in range(300)),
    *[(7, "twice the same")] * 2,
    (None, "no ID"),
]


@cache
def both_ways(name: str) -> tuple[Encoder, Tokenizer]:
    encoder = Encoder.from_file(name, end_id=2)
    return encoder, Tokenizer.from_str(encoder.definition)


def assert_matches_tokenizer(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    for text, actual in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert actual.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ], repr(text)


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_matches_tokenizer(*both_ways(name), texts)


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_encoding_matches_tokenizer_for_all_edge_case_fragment_triples(name):
    texts = [f"{a}{b}{c}x" for a in FRAGMENTS for b in FRAGMENTS for c in FRAGMENTS]
    assert_matches_tokenizer(
        *both_ways(name), [*texts, " ".join(map(chr, range(32, 256)))]
    )


def test_encoding_handles_word_cache_reset_and_unsupported_tokenizer_fallback(
    monkeypatch,
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    definition = json.loads(both_ways(BYTE_LEVEL)[0].definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    unsupported_json = json.dumps(definition)
    for pair in (
        both_ways(BYTE_LEVEL),
        (Encoder(unsupported_json, 2), Tokenizer.from_str(unsupported_json)),
    ):
        for seed in range(3):
            assert_matches_tokenizer(*pair, [f"{generate_text(seed, 200)}.\nMore", ""])


def make_pieces(*lengths: int) -> list[Piece]:
    return [Piece(0, 0, length, length, b"") for length in lengths]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window] for window in windows]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = SequencePacker(2, capacity=10)
    assert get_piece_lengths(
        packer.place(make_pieces(5, 7, 2, 6, 10, 4, 1), max_room=1)
    ) == [[7, 2], [10], [6, 4]]
    assert get_piece_lengths(packer.leftovers()) == [[5, 1]]


def test_packer_splits_pieces_that_do_not_fit_instead_of_padding():
    online_packer = SequencePacker(2, capacity=10)
    merge_packer = SequencePacker(2, capacity=10)
    assert get_piece_lengths(online_packer.place(make_pieces(6, 6, 6), max_room=1)) == [
        [6, 4]
    ]
    merge_packer.squeeze(make_pieces(6, 6, 6))
    assert get_piece_lengths(online_packer.leftovers()) == [
        [6, 2]
    ] and get_piece_lengths(merge_packer.leftovers()) == [[6, 4], [6, 2]]


def test_packing_emits_each_token_once_with_low_padding(spark):
    docs = with_conflicting_columns(
        documents(spark, ROWS, 5), "pieces", "team", "start"
    )
    packed_df = pack_documents(
        docs,
        Encoder.from_file(WORD_LEVEL, 2),
        capacity=256,
        open_windows=16,
        merged_tasks=3,
    )
    sequences = packed_df.collect()
    pieces = unpack_pieces(packed_df).collect()

    expected = Counter(
        (doc_id, len(ids), *indexed_token)
        for (doc_id, _), ids in zip(
            ROWS, reference_token_ids(WORD_LEVEL, [text for _, text in ROWS], 2)
        )
        for indexed_token in enumerate(ids)
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        end_offsets = np.cumsum([piece.length for piece in sequence.pieces]).tolist()
        assert [piece.offset for piece in sequence.pieces] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == sequence.n_tokens <= 256
        assert sequence.padding == (
            0 if sequence.n_tokens.bit_count() == 1 else 256 - sequence.n_tokens
        )
    assert sum(sequence.padding for sequence in sequences) < 0.02 * 256 * len(sequences)


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_preserves_order_for_full_and_range_reads(
    spark, tmp_path, encoding, stored_as
):
    docs = with_conflicting_columns(documents(spark, ROWS), "shard", "token_ids")
    layout = ParquetLayout(
        encoding, row_group_bytes=8_000, page_bytes=1_000, page_rows=8
    )
    write_token_store(docs, Encoder.from_file(BYTE_LEVEL, 0), str(tmp_path), 3, layout)
    store = TokenStore.open(spark, str(tmp_path))

    rows = store.documents().orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in ROWS),
        reference_token_ids(BYTE_LEVEL, [text for _, text in ROWS], 0),
    )
    assert Counter((row.doc_id, *row.token_ids) for row in rows) == Counter(
        (doc_id, *ids) for doc_id, ids in expected
    )
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]

    stream = [token for row in rows for token in row.token_ids]
    for start, stop in (
        (3, 9),
        (len(stream) - 15_000, len(stream) + 5),
        (len(stream), len(stream) + 1),
    ):
        range_rows = store.token_range(start, stop).orderBy("start").collect()
        assert [token for row in range_rows for token in row.token_ids] == stream[
            start:stop
        ]

    paths = sorted(tmp_path.glob("tokens/*.parquet"))
    assert [
        token
        for path in paths
        for ids in pq.read_table(path)["token_ids"].to_pylist()
        for token in ids
    ] == stream
    footer = pq.read_metadata(paths[-1])
    column = footer.row_group(0).column(4)
    assert (
        footer.num_row_groups > 1
        and column.has_offset_index
        and footer.row_group(0).column(0).has_column_index
    )
    assert stored_as in column.encodings
    with pytest.raises(AnalysisException):
        write_token_store(docs, Encoder.from_file(BYTE_LEVEL, 0), str(tmp_path))


def test_empty_input_produces_no_sequences_and_empty_store(spark, tmp_path):
    encoder = Encoder.from_file(BYTE_LEVEL, 0)
    empty_df = documents(spark, [])
    assert pack_documents(empty_df, encoder).count() == 0
    assert write_token_store(empty_df, encoder, str(tmp_path)).documents().count() == 0
