"""Task-local word shingling: frequency ordering for prefix filtering, and exact Jaccard comparison within a group."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from gelsieve.llm import words
from gelsieve.llm.words import TokenizedTexts

SHINGLE_COUNTER_BITS, WORD_COUNTER_BITS = 21, 19

SIGNATURE_SCHEMA = pa.schema(
    {
        "fingerprint": pa.binary(),
        "n_shingles": pa.int64(),
        "needed": pa.int64(),
        "tokens": pa.list_(pa.int64()),
    }
)

# Token layout, most significant bit first: a zero sign bit, 5 bits of document frequency, 8 bits of
# word frequency, then the shingle hash. Sorting tokens numerically therefore puts the rarest first.
_HASH_BITS, _COMMONNESS_BITS = 50, 8

# Require one extra shared token per this many shingles, to prune coincidental matches.
_SHINGLES_PER_WITNESS = 50

_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Similarity:
    """Match threshold: two texts' ``width``-word shingle sets need a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap with any matching set, which is also a lower bound on that set's size."""
        return -(-size * self.percent // 100)

    def rare_count(self, size: int) -> int:
        """Return the prefix length: the number of rarest shingles in a set's signature.

        The ``k``-th rarest shingle shared by two matching sets is among the rarest
        ``size - least_overlap + k`` of each.
        """
        return min(
            size, size - self.least_overlap(size) + 1 + size // _SHINGLES_PER_WITNESS
        )

    def needed(self, size: int) -> int:
        """Return the minimum overlap between a set's prefix and the prefix of any matching set."""
        return 1 + self.least_overlap(size) // _SHINGLES_PER_WITNESS


@dataclass(frozen=True)
class ShingleBatch:
    """Shingles for a batch of texts, including duplicates. Text ``i`` has ``starts[bounds[i] : bounds[i + 1]]``."""

    words: TokenizedTexts
    starts: np.ndarray
    bounds: np.ndarray
    width: int

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleBatch:
        padded = TokenizedTexts.split(texts, lower_ascii=True).padded(width)
        return cls(
            padded,
            padded.window_starts(width),
            words.sizes_to_offsets(padded.window_counts(width)),
            width,
        )

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes and the shingle hashes."""
        word_hashes = self.words.hashes()
        return word_hashes, words.window_hashes(word_hashes, self.starts, self.width)

    def memberships(self) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, shingle ID) pairs. Shingles are compared by their words, not by hash."""
        ids = words.factorize_rows(
            np.column_stack(
                [self.words.ids[self.starts + i] for i in range(self.width)]
            )
        )
        text_ids = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        pairs = words.distinct(ids.astype(np.int64) << 32 | text_ids)
        return pairs & 0xFFFFFFFF, pairs >> 32


def count_shingles(texts: pa.Array, width: int) -> Iterator[tuple[str, np.ndarray]]:
    """Yield partial word and shingle counts per hash bucket, to be summed for `ShingleFrequencyOrder.from_counts`."""
    for chunk in words.iter_text_slices(texts):
        word_hashes, shingle_hashes = ShingleBatch.of(chunk, width).hashes()
        yield "word_counts", words.bucket_counts(word_hashes, WORD_COUNTER_BITS)
        yield "shingle_counts", words.bucket_counts(
            shingle_hashes, SHINGLE_COUNTER_BITS
        )


@dataclass(frozen=True)
class ShingleFrequencyOrder:
    """Global shingle ordering, rarest first. The ordering affects performance but not which texts match."""

    word_levels: np.ndarray
    shingle_levels: np.ndarray

    @classmethod
    def from_counts(
        cls, word_counts: np.ndarray, shingle_counts: np.ndarray
    ) -> ShingleFrequencyOrder:
        # Collisions with unique shingles inflate every bucket, so only counts above that baseline are informative.
        baseline = np.median(shingle_counts)
        excess = (shingle_counts - baseline) / (3 * np.sqrt(baseline) + 3)
        levels = (
            np.frexp(np.maximum(np.floor(counts), 0))[1]
            for counts in (word_counts, excess)
        )
        return cls(
            *(
                np.minimum(level, max_level).astype(np.uint8)
                for level, max_level in zip(levels, (63, 31))
            )
        )

    def signatures(
        self, texts: pa.Array, similarity: Similarity
    ) -> dict[str, list | pa.Array]:
        """Return the 128-bit fingerprint, size, minimum prefix overlap and prefix tokens of each text's shingle set."""
        shingles = ShingleBatch.of(texts, similarity.width)
        word_hashes, shingle_hashes = shingles.hashes()
        tokens = self._tokens(shingles, word_hashes, shingle_hashes)
        fingerprints, sizes, prefixes = [], [], []
        for start, end in zip(
            shingles.bounds[:-1].tolist(), shingles.bounds[1:].tolist()
        ):
            unique_hashes = words.distinct(shingle_hashes[start:end])
            fingerprints.append(xxhash.xxh3_128_digest(unique_hashes.tobytes()))
            sizes.append(len(unique_hashes))
            prefixes.append(
                words.distinct(tokens[start:end])[
                    : similarity.rare_count(len(unique_hashes))
                ]
            )
        offsets = words.sizes_to_offsets([len(prefix) for prefix in prefixes]).astype(
            np.int32
        )
        return {
            "fingerprint": fingerprints,
            "n_shingles": sizes,
            "needed": [similarity.needed(size) for size in sizes],
            "tokens": pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)),
        }

    def _tokens(
        self,
        shingles: ShingleBatch,
        word_hashes: np.ndarray,
        shingle_hashes: np.ndarray,
    ) -> np.ndarray:
        level_cumsum = words.sizes_to_offsets(
            self.word_levels[words.bucket_indices(word_hashes, WORD_COUNTER_BITS)]
        )
        word_level_sum = (
            level_cumsum[shingles.starts + shingles.width]
            - level_cumsum[shingles.starts]
        )
        level = self.shingle_levels[
            words.bucket_indices(shingle_hashes, SHINGLE_COUNTER_BITS)
        ].astype(np.int64)
        rank = level << _COMMONNESS_BITS | np.minimum(
            word_level_sum, 2**_COMMONNESS_BITS - 1
        )
        return rank << _HASH_BITS | words.bucket_indices(shingle_hashes, _HASH_BITS)


def link_group(
    texts: pa.Array, is_member: np.ndarray, is_query: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return the lowest index in each text's connected component, using query-member matches as edges."""
    text_ids, shingle_ids = ShingleBatch.of(texts, similarity.width).memberships()
    sizes = np.bincount(text_ids, minlength=len(texts))

    def occurs_in_other_text(text_mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(shingle_ids, text_mask[text_ids])[shingle_ids]
            > text_mask[text_ids]
        )

    # A query's overlap with the union of the members is an upper bound on its overlap with any one member.
    in_union = occurs_in_other_text(is_member)
    is_query = is_query & (
        100 * np.bincount(text_ids, in_union, len(texts)) >= similarity.percent * sizes
    )
    is_shared = np.bincount(shingle_ids, in_union & is_query[text_ids]) > 0
    text_ids, cols = (
        text_ids[is_shared[shingle_ids]],
        (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]],
    )

    queries = np.flatnonzero(is_query)
    members = np.flatnonzero(is_member)
    overlaps = np.zeros((len(queries), len(members)), np.int64)
    for start in range(0, int(is_shared.sum()), _COLUMNS_PER_PRODUCT):
        block = slice(*np.searchsorted(cols, [start, start + _COLUMNS_PER_PRODUCT]))
        incidence_matrix = np.zeros(
            (len(texts), cols[block][-1] - start + 1), np.float32
        )
        incidence_matrix[text_ids[block], cols[block] - start] = 1
        overlaps += (incidence_matrix[queries] @ incidence_matrix[members].T).astype(
            np.int64
        )
    union_sizes = sizes[queries, None] + sizes[members] - overlaps
    query_indices, member_indices = np.nonzero(
        100 * overlaps >= similarity.percent * union_sizes
    )
    return _component_roots(len(texts), queries[query_indices], members[member_indices])


def _component_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
