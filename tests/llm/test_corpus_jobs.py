"""Tests for the built-in corpus queries and the corpus pipeline on the supplied tables."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gelsieve.llm import queries
from gelsieve.llm.licenses import WORD_PATTERN
from gelsieve.llm.shingles import Similarity
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.sources.scratch import staged
from gelsieve.sources.tables import read_table
from tests.comparing import assert_tables_equal, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import reference_components

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def read_column_by_id(
    data_dir: str, column: str, table_name: str = "documents"
) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.nearest_embeddings, queries.near_copy_components],
)
def test_query_matches_reference_sql(spark, medium_data, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{medium_data}/{name}.parquet'"
            )
        expected = connection.sql(
            getattr(queries, f"{query.__name__.upper()}_SQL")
        ).to_arrow_table()
    assert_tables_equal(query(spark, medium_data).toArrow(), expected)


def test_license_report_counts_every_exact_phrase_match(spark, medium_data):
    texts = read_column_by_id(medium_data, "text")
    rows = queries.license_report(spark, medium_data).collect()
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        words = re.findall(WORD_PATTERN, ascii_lower(texts[row.doc_id]))
        padded_text = f" {' '.join(words)} "
        labels_by_position = {
            padded_text.count(" ", 0, match.start()): label
            for phrase, label in LICENSE_PHRASES.items()
            for match in re.finditer(f"(?= {phrase} )", padded_text)
        }
        bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_position),
            *bounds,
            ",".join(sorted(set(labels_by_position.values()))),
        )
        assert set(labels_by_position.values()) <= set(row.labels.split(","))


def test_stored_tokens_match_reference_tokenizer(spark, small_data):
    texts = read_column_by_id(small_data, "text")
    encoded = reference_token_ids("byte_bpe_50k.json", texts.values(), 0)
    offsets = np.cumsum([0, *map(len, encoded)])
    expected = [
        (doc_id, offset, len(ids), checksum(ids))
        for doc_id, offset, ids in zip(texts, offsets, encoded)
    ]
    assert collect_sorted_tuples(queries.stored_tokens(spark, small_data)) == expected


def test_packed_pieces_match_reference_tokenizer(spark, small_data):
    texts = read_column_by_id(small_data, "text")
    encoded = dict(
        zip(texts, reference_token_ids("word_bpe_49k.json", texts.values(), 2))
    )
    token_counts = Counter()
    actual = collect_sorted_tuples(queries.packed_pieces(spark, small_data))
    for doc_id, start, length, ids_crc32, doc_tokens, *_ in actual:
        assert (start, doc_tokens) == (token_counts[doc_id], len(encoded[doc_id]))
        assert ids_crc32 == checksum(encoded[doc_id][start : start + length])
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert len({row[5] for row in actual}) < token_counts.total() / 4096 + 2


def test_quality_predictions_match_labels(spark, medium_data):
    quality = read_column_by_id(medium_data, "quality", "labels")
    rows = queries.quality_report(spark, medium_data).collect()
    matches = [
        row.kept == quality[row.doc_id]
        for row in rows
        if row.doc_id in quality and not row.base_failed
    ]
    assert np.mean(matches) > 0.99


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_data):
    languages = read_column_by_id(medium_data, "lang")
    rows = queries.predicted_languages(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_loss_spans_cover_each_participant_message_exactly_once(spark, medium_data):
    messages = pq.read_table(f"{medium_data}/conversations.parquet").to_pylist()
    rows = queries.dialogue_perspectives(spark, medium_data).collect()
    assert Counter(
        (row.conv_id, row.assistant, row.text[a:b])
        for row in rows
        for a, b in row.loss_spans
    ) == Counter(
        (msg["conv_id"], msg["role"], f"{msg['text']}<|im_end|>")
        for msg in messages
        if msg["role"] != "system"
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, medium_data):
    mix_pdf = queries.source_mix(spark, medium_data).toArrow().to_pandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()


def test_each_stage_is_applied_and_handles_edge_case_rows(spark, small_data):
    source_df = read_table(spark, small_data, "documents")
    texts = read_column_by_id(small_data, "text")
    quality = read_column_by_id(small_data, "quality", "labels")
    long_text = " ".join(
        " ".join(texts[doc_id].split()[::-1]) for doc_id in quality if quality[doc_id]
    )
    edge_case_rows = [
        (1_000 + index, text, "en", None, None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    unknown_lang_row = (
        2_000,
        "αυτό είναι ένα κείμενο σε μια γλώσσα που κανένα άλλο έγγραφο δεν έχει",
        None,
        None,
        None,
    )
    rows = [
        *edge_case_rows,
        unknown_lang_row,
        *[(None, long_text, None, None, None)] * 2,
    ]
    docs_df = source_df.union(
        create_local_dataframe(spark, rows, source_df.schema.toDDL())
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "score", "size", "copies", "row_key", "start"
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs_df.columns
        docs_df = staged(stage(spark, docs_df, small_data), name)
        outputs[name] = sorted(
            docs_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
        )
        assert docs_df.columns == columns and {row.kept for row in outputs[name]} == {
            "other"
        }
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert not any(
        id_counts["quality"][doc_id] for doc_id in quality if not quality[doc_id]
    )
    assert (
        id_counts["quality"] - id_counts["language"] == {2_000: 1}
        and id_counts["language"][None] == 2
    )
    components = reference_components(
        [row.text for row in outputs["language"]], Similarity(5, 80)
    )
    assert outputs["near_duplicates"] == [
        outputs["language"][index] for index, *_, is_first in components if is_first
    ]
    assert (
        set(id_counts["mixing"]) < set(id_counts["near_duplicates"])
        and max(id_counts["mixing"].values()) == 3
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, small_data).collect()
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == id_counts["mixing"]
    )


def test_language_filter_drops_undeclared_same_script_language_and_keeps_short_texts(
    spark, medium_data
):
    texts = read_column_by_id(medium_data, "text")
    languages = read_column_by_id(medium_data, "lang")
    high_quality_ids = [
        doc_id
        for doc_id, quality in read_column_by_id(
            medium_data, "quality", "labels"
        ).items()
        if quality
    ]
    high_quality_ids = [
        doc_id for doc_id in high_quality_ids if len(texts[doc_id].split()) >= 100
    ]
    known_lang_ids = [
        doc_id for doc_id in high_quality_ids if languages[doc_id] != "fr"
    ]
    rows = [
        (doc_id, texts[doc_id], languages[doc_id] if doc_id in known_lang_ids else None)
        for doc_id in high_quality_ids
    ]
    # Synthetic rows: mislabelled random letters, and a truncated text both on its own and repeated.
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + " " * 5, k=7_000))
    short_text = " ".join(texts[known_lang_ids[0]].split()[:5])
    rows += [
        (-1, noise, "en"),
        (-2, None, "en"),
        (-3, "123", None),
        (-4, short_text, None),
        (-5, f"{short_text} " * 500, None),
    ]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    )
    retained_rows = corpus_pipeline.keep_known_languages(
        spark, docs_df, medium_data
    ).collect()
    # French document 39 quotes a long English passage, so it does resemble a declared language.
    assert sorted(row.doc_id for row in retained_rows) == sorted(
        [-5, -4, 39, *known_lang_ids]
    )
    assert len(high_quality_ids) - len(known_lang_ids) > 30


def test_pipeline_runs_on_empty_tables(spark, small_data, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{small_data}/{name}").slice(0, 0), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
