"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the data directory. All stages except the last preserve the input schema. Each stage's output is
materialized as Parquet in the shared directory, so losing an executor never recomputes an earlier stage.

Every stage reads texts without truncation, passes extra columns through unchanged regardless of
their names, and returns empty output for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.functions.literals import quoted
from gelsieve.llm import jaccard, language, language_filter, mixing, queries
from gelsieve.sources.scratch import create_scratch_dir, scratch_scope, materialize_in
from gelsieve.sources.tables import read_table

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or dissimilar to the trusted ones in ``labels``.

    Null and empty texts are dropped. Nulls in other columns are ignored, and duplicate rows are
    kept or dropped together.
    """
    labels = read_table(spark, sf_dir, "labels")
    return _filter_preserving_columns(
        docs, lambda df: queries.score_quality_from_labels(df, labels).filter("kept")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages declared in the corpus.

    A document matches a language if it scores at least half the median of that language's documents
    of similar length. Documents with a null ``lang`` are filtered the same way and are not modified.
    If no document declares a language, there is no baseline, so only documents without letters are
    dropped. Duplicate rows are kept or dropped together.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return _filter_preserving_columns(
        docs, lambda df: language_filter.drop_unknown_languages(df, model)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group (five-word shingles, Jaccard 0.8).

    Identical rows are deduplicated, null IDs sort last, and texts without words are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to match round-robin source weights of 5, 2 and 1.

    Copies keep their ``doc_id`` and are spread out by shuffling. A null source sorts last, a null
    text counts as zero words, and duplicate rows are sampled together.
    """
    weight = mixing.round_robin_weights(*queries.SOURCE_WEIGHTS)
    return _filter_preserving_columns(
        docs, lambda df: mixing.repeat_and_shuffle(mixing.mix_sources(df, weight))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences and return the packed pieces.

    A null or empty text yields only the end token ID. A null ``doc_id`` is passed through.
    """
    return queries.piece_report(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, releasing each stage's scratch tables once its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        with scratch_scope(spark):
            docs = materialize_in(stage(spark, docs, sf_dir), stage_dir)
    return docs


def _filter_preserving_columns(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn``, temporarily renaming pass-through columns to avoid name collisions."""
    names = [
        name if name.lower() in _OPERATOR_INPUT_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return filter_fn(docs.toDF(*names)).select(*map(quoted, names)).toDF(*docs.columns)
