"""Filter out texts that match none of a model's languages.

Languages that use the same alphabet share trigrams, so a long text in an unknown language can score
higher than a short text in a known one, and no fixed threshold separates them. Each text is instead
compared with the median score of labelled texts of similar length. Length is the number of distinct
trigrams, since repeating a sentence does not increase its similarity to a prototype.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.llm.batches import with_text_fields
from gelsieve.llm.expressions import sanitized_text
from gelsieve.llm.language import LANGUAGE_SCHEMA, LanguageModel, trigrams_of
from gelsieve.llm.words import distinct
from gelsieve.operators.frames import (
    lookup_join,
    create_local_dataframe,
    unique_column_name,
)
from gelsieve.sources.scratch import staged

# The score scales with the square root of a language's share of the text, so this requires a share of about 25%.
MIN_FRACTION_OF_MEDIAN = 0.5

_SCORE_SCHEMA = LANGUAGE_SCHEMA.append(pa.field("length", pa.int64()))

# Lengths are bucketed into log-scale bands whose range exceeds the maximum string length.
_BANDS_PER_DOUBLING = 4
_BANDS = np.arange(32 * _BANDS_PER_DOUBLING)
_TEXTS_PER_MEDIAN = 15


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Keep rows whose ``text`` scores at least half the median for its length and predicted language.

    ``model`` must have been fitted on ``docs``. Medians come from all rows with a ``lang`` and at
    least one letter. Rows are then filtered on their text alone, so duplicates get the same result.
    Texts with no letters are dropped. Each text is scored once, and the schema is unchanged.
    """
    digest_col = unique_column_name(docs, "digest")
    keyed_df = docs.withColumn(digest_col, F.unhex(F.sha2(sanitized_text(), 256)))

    def score_batch(texts: pa.Array) -> dict[str, tuple]:
        rows = (
            (*model.closest(trigrams), len(distinct(trigrams)))
            for trigrams in map(trigrams_of, texts.to_pylist())
        )
        return dict(zip(_SCORE_SCHEMA.names, zip(*rows)))

    scores_df = with_text_fields(
        keyed_df.select(digest_col, sanitized_text().alias("text"), "lang"),
        score_batch,
        _SCORE_SCHEMA,
    )
    band = F.floor(F.log2("length") * _BANDS_PER_DOUBLING).alias("band")
    scores_df = staged(
        scores_df.select(digest_col, "lang", "lang_pred", "score", band), "scores"
    )
    joined_df = lookup_join(
        scores_df, _score_thresholds(scores_df), ["lang_pred", "band"]
    )
    unknown_df = joined_df.where(
        F.col("band").isNull() | (F.col("score") < F.col("cutoff"))
    )
    filtered_df = lookup_join(
        keyed_df,
        staged(unknown_df.select(digest_col).distinct(), "unknown"),
        digest_col,
        "anti",
    )
    return filtered_df.drop(digest_col)


def _score_thresholds(scores_df: DataFrame) -> DataFrame:
    """Compute the minimum accepted score per language and band. Only a bounded-size histogram is collected."""
    labelled_df = scores_df.where(F.col("lang").isNotNull() & F.col("band").isNotNull())
    histogram_df = labelled_df.groupBy(
        sanitized_text("lang").alias("lang"), "band", F.round("score", 2).alias("score")
    ).count()
    rows = [
        (language, band, MIN_FRACTION_OF_MEDIAN * median)
        for language, group in histogram_df.toArrow().to_pandas().groupby("lang")
        for band, median in enumerate(
            _median_scores_by_band(
                *group[["band", "score", "count"]].to_numpy().T
            ).tolist()
        )
    ]
    return create_local_dataframe(
        scores_df.sparkSession, rows, "lang_pred string, band long, cutoff double"
    )


def _median_scores_by_band(
    bands: np.ndarray, scores: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate the median score for each of `_BANDS` from one language's histogram.

    Sparse bands are pooled so that an outlier cannot determine its own threshold. Below the shortest
    pool the score scales with the square root of the length; above the longest it is constant.
    """
    pool_ends, pending_count = [], 0
    for band in distinct(bands):
        pending_count += counts[bands == band].sum()
        if pending_count >= _TEXTS_PER_MEDIAN:
            pool_ends.append(band)
            pending_count = 0
    pool_ids = np.searchsorted(pool_ends[:-1], bands)
    pool_masks = [pool_ids == pool_id for pool_id in distinct(pool_ids)]
    median_bands, median_scores = (
        [_weighted_median(values[mask], counts[mask]) for mask in pool_masks]
        for values in (bands, scores)
    )
    length_ratio = 2 ** (np.minimum(_BANDS - median_bands[0], 0) / _BANDS_PER_DOUBLING)
    return np.interp(_BANDS, median_bands, median_scores) * np.sqrt(length_ratio)


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    order = values.argsort()
    return values[order[np.searchsorted(counts[order].cumsum(), counts.sum() / 2)]]
