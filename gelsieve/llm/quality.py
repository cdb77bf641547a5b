"""Filter documents by their n-gram likelihood under a trusted set relative to the raw corpus.

Unigrams and bigrams of words and punctuation runs are hashed into a fixed number of buckets. One
multinomial over the buckets is fitted on the trusted documents and another on the whole corpus. A
document's score is its log-likelihood ratio divided by its n-gram count. Fitting and scoring take
one scan each, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.llm import words
from gelsieve.llm.batches import sum_vectors, with_text_fields
from gelsieve.llm.expressions import sanitized_text
from gelsieve.llm.words import TokenizedTexts

NGRAM_SIZES = (1, 2)
DEFAULT_MIN_LOG_RATIO = math.log(0.5)

# Heuristic filters that reject a document regardless of its score.
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

_SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))

# Log ratios are fixed-point integers (millionths), so scores do not depend on how documents are batched.
_UNITS_PER_NAT = 10**6

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
QUALITY_SCHEMA = pa.schema(
    dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | {"base_failed": pa.bool_(), "kept": pa.bool_(), "log_ratio": pa.float64()}
)


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of trusted to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log ratio per n-gram in nats, or 0 for a text without words."""
        bucket_bits = len(self.log_ratios).bit_length() - 1
        totals, n_ngrams = np.zeros((2, len(texts)), np.int64)
        for hashes, counts in _hash_ngrams(texts):
            prefix_sums = words.sizes_to_offsets(
                self.log_ratios[words.bucket_indices(hashes, bucket_bits)]
            )
            totals += np.diff(prefix_sums[words.sizes_to_offsets(counts)])
            n_ngrams += counts
        return totals / np.maximum(n_ngrams, 1) / _UNITS_PER_NAT


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    max_trusted: int = 200_000,
    bucket_bits: int = 18,
    smoothing: float = 1.0,
) -> QualityModel:
    """Fit the raw multinomial on all ``docs`` and the target multinomial on those listed in ``trusted``.

    Both inputs need ``doc_id``; null, duplicate and unknown IDs in ``trusted`` add no counts. Only
    the ``max_trusted`` trusted IDs with the lowest hashes are used, to bound the broadcast size. Raw
    counts are scaled to the trusted total before ``smoothing`` is added to each bucket, so rare
    n-grams do not bias the score. If the trusted set has no words, every score is 0.
    """

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        for name, mask in (
            ("trusted", batch["trusted"]),
            ("other", pc.invert(batch["trusted"])),
        ):
            for texts in words.iter_text_slices(batch["text"].filter(mask)):
                hashes = np.concatenate([hashes for hashes, _ in _hash_ngrams(texts)])
                yield name, words.bucket_counts(hashes, bucket_bits)

    trusted_ids = trusted.select("doc_id").dropna().distinct()
    sampled_ids = trusted_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    flagged_docs = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_ids.withColumn("trusted", F.lit(True))), "doc_id", "left"
    )
    counts = sum_vectors(
        flagged_docs.select("text", F.col("trusted").isNotNull().alias("trusted")),
        count_ngrams,
    )

    target_counts = counts.get("trusted", np.zeros(2**bucket_bits, np.int64))
    raw_counts = target_counts + counts.get("other", 0)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log((target_counts + smoothing) / (expected_counts + smoothing))
    return QualityModel(np.rint(log_ratios * _UNITS_PER_NAT).astype(np.int32))


def score_quality(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = DEFAULT_MIN_LOG_RATIO
) -> DataFrame:
    """Add text statistics, the ``log_ratio`` score and the ``kept`` flag to every row.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by 5-grams that occur more than once.
    ``base_failed`` flags documents with fewer than 10 words or over 20% repeated words. Others are
    kept if they score at least ``min_log_ratio``. Text similar to the trusted set scores around 0. The
    default rejects a document whose typical n-gram is less than half as likely there as in the corpus.

    Null text has no words and is rejected. Texts are never truncated, and identical texts produce
    identical results.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        stats = _text_statistics(texts)
        log_ratio = model.scores(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
        )
        base_failed = (stats["n_words"] < MIN_WORDS) | is_repetitive
        passes_filters = ~base_failed & (log_ratio >= min_log_ratio)
        return stats | {
            "base_failed": base_failed,
            "kept": passes_filters,
            "log_ratio": log_ratio,
        }

    return with_text_fields(docs, score_batch, QUALITY_SCHEMA)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and per-text n-gram counts for each n-gram size."""
    tokenized = TokenizedTexts.split(texts, words.WORD_PUNCT_BYTE_CLASSES)
    hashes = tokenized.hashes()
    for n in NGRAM_SIZES:
        yield words.window_hashes(
            hashes, tokenized.window_starts(n), n
        ), tokenized.window_counts(n)


def _text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    tokenized = TokenizedTexts.split(texts)
    data, offsets = words.concat_utf8(texts)
    symbol_positions = np.flatnonzero(words.classify_bytes(data, _SYMBOLS).view(bool))
    return {
        "n_words": tokenized.sizes,
        "word_chars": tokenized.totals(
            pc.utf8_length(tokenized.vocabulary).to_numpy()[tokenized.ids]
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": _count_duplicate_lines(
            TokenizedTexts.split(texts, words.LINE_BYTE_CLASSES)
        ),
        "n_repeat_words": _count_repeated_words(tokenized),
    }


def _count_duplicate_lines(lines: TokenizedTexts) -> np.ndarray:
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    _, first_indices = np.unique(
        lines.owners.astype(np.int64) << 32 | lines.ids, return_index=True
    )
    is_duplicate = has_word[lines.ids]
    is_duplicate[first_indices] = False
    return lines.totals(is_duplicate)


def _count_repeated_words(tokenized: TokenizedTexts) -> np.ndarray:
    starts = tokenized.window_starts(REPEAT_WINDOW)
    columns = [tokenized.ids[starts + offset] for offset in range(REPEAT_WINDOW)]
    ngram_ids = words.factorize_rows(
        np.column_stack([tokenized.owners[starts], *columns])
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(tokenized.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return tokenized.totals(is_covered)
