"""Split a batch of texts into words and n-grams using vectorized operations within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are tens of times larger than the text, so texts are processed in slices.
SLICE_BYTES = 2 * 2**20

WHITE_SPACE = b" \t\n\v\f\r"

# Lookup tables that map each byte to a class. A run of bytes of one class is a token; class 0 is skipped.
WORD_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
WORD_PUNCT_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
LINE_BYTE_CLASSES = bytes(byte != ord("\n") for byte in range(256))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices with as many whole texts as fit in `SLICE_BYTES`, and at least one."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = SLICE_BYTES + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield texts[start:stop]
        # Python workers are long-lived, and Arrow would otherwise retain the memory used for earlier slices.
        pa.default_memory_pool().release_unused()
        start = stop


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Texts must not be null."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def classify_bytes(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), np.uint8)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For short arrays this is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign each matrix row a zero-based code. Rows share a code if and only if they are equal."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.dictionary_encode().indices.to_numpy()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens of several texts. Text ``i`` has ``vocabulary[ids[bounds[i] : bounds[i + 1]]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def cut(
        cls,
        data: bytes,
        text_offsets: np.ndarray,
        is_start: np.ndarray,
        byte_classes: np.ndarray | None = None,
    ) -> TokenizedTexts:
        """Split before each text and each byte marked in ``is_start``. Drop tokens whose first byte has class 0."""
        is_start[text_offsets[text_offsets < len(data)]] = True
        starts = np.flatnonzero(is_start)
        offsets = pa.py_buffer(np.append(starts, len(data)))
        tokens = pa.LargeStringArray.from_buffers(
            len(starts), offsets, pa.py_buffer(data)
        )
        if byte_classes is not None:
            keep_indices = np.flatnonzero(byte_classes[starts] > 0)
            tokens = tokens.take(keep_indices)
            starts = starts[keep_indices]
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            encoded.dictionary,
        )

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        table: bytes = WORD_BYTE_CLASSES,
        lower_ascii: bool = False,
    ) -> TokenizedTexts:
        """Tokenize texts into runs of bytes that ``table`` maps to the same nonzero class."""
        data, text_offsets = concat_utf8(texts)
        byte_classes = classify_bytes(data, table)
        is_start = np.ones(len(data), bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_start[1:])
        return cls.cut(
            data.lower() if lower_ascii else data, text_offsets, is_start, byte_classes
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def padded(self, width: int) -> TokenizedTexts:
        """Pad texts to at least ``width`` tokens with empty strings. Texts without tokens stay empty."""
        pad_counts = np.where(self.sizes > 0, np.maximum(width - self.sizes, 0), 0)
        ids = np.insert(
            self.ids, np.repeat(self.bounds[1:], pad_counts), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        return TokenizedTexts(
            ids, sizes_to_offsets(self.sizes + pad_counts), vocabulary
        )

    def window_counts(self, width: int) -> np.ndarray:
        return np.maximum(self.sizes - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` tokens that lies within a single text."""
        return concat_ranges(self.bounds[:-1], self.window_counts(width))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        words = self.vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.ids
        ]


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the window of ``width`` tokens at each start index."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + n_windows]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined[starts]


def bucket_indices(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2**bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def bucket_counts(hashes: np.ndarray, bits: int) -> np.ndarray:
    return np.bincount(bucket_indices(hashes, bits), minlength=2**bits)
