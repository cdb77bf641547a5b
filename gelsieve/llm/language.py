"""Identify languages with hyperdimensional character-trigram profiles.

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product
of its letter vectors, each rotated by its position (binding). A text profile is the sum of its
trigram vectors, each weighted by the square root of its count (bundling), and a language prototype
is the sum of that language's text profiles. The predicted language is the one whose prototype has
the highest cosine similarity with the text profile.

The model stores one vector per language regardless of the number of trigrams in the corpus.
Training and prediction each take a single scan and never shuffle the text.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.llm.batches import sum_vectors, with_text_fields
from gelsieve.llm.expressions import sanitized_text
from gelsieve.llm.words import distinct, iter_text_slices

UNDETERMINED = "und"
LANGUAGE_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})

# A trigram is packed into one integer as three 21-bit code points.
_SHIFTS = np.array([42, 21, 0])
_CODE_POINT_MASK = 2**21 - 1

# A byte can count this many set bits without overflow, so one 64-bit addition sums eight dimensions.
_BYTE_CAPACITY = 255
_TRIGRAMS_PER_STEP = 8 * _BYTE_CAPACITY


@dataclass(frozen=True)
class HypervectorSpace:
    """A space of random letter vectors, stored as bits (1 means -1) so that multiplication is an XOR."""

    dimensions: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 256 or self.dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64 and at least 256")

    def profile(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the sum of the trigram vectors."""
        negative_counts = np.zeros(self.dimensions, np.int64)
        for bits in self._bound(trigrams):
            negative_counts += bits.view(np.uint64).sum(axis=0).view(np.uint8)
        return len(trigrams) - 2 * negative_counts

    def weighted_profile(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the sum of the trigram vectors, weighted by ``counts``."""
        total = np.zeros(self.dimensions, np.int64)
        for bit in range(int(counts.max(initial=0)).bit_length()):
            total += self.profile(trigrams[counts >> bit & 1 == 1]) << bit
        return total

    def _bound(self, trigrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield trigram vectors, unpacked to one byte per dimension, in batches of at most `_BYTE_CAPACITY`."""
        for start in range(0, len(trigrams), _TRIGRAMS_PER_STEP):
            letters = (
                trigrams[start : start + _TRIGRAMS_PER_STEP] >> _SHIFTS[:, None]
                & _CODE_POINT_MASK
            )
            alphabet = distinct(letters.ravel())
            first, second, third = np.searchsorted(alphabet, letters)
            rotated = np.stack(
                [_rotated_letter_vectors(self, letter) for letter in alphabet.tolist()],
                axis=1,
            )
            vectors = rotated[0][first] ^ rotated[1][second] ^ rotated[2][third]
            for offset in range(0, len(vectors), _BYTE_CAPACITY):
                packed = vectors[offset : offset + _BYTE_CAPACITY].view(np.uint8)
                yield np.unpackbits(packed).reshape(-1, self.dimensions)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one unit-length prototype per language, in the order of ``languages``."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        return self.closest(trigrams_of(text))

    def closest(self, trigrams: np.ndarray) -> tuple[str, float]:
        if not len(trigrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = self.space.profile(trigrams).astype(float)
        similarities = self.prototypes @ profile / np.linalg.norm(profile)
        best_index = int(similarities.argmax())
        return self.languages[best_index], min(
            max(float(similarities[best_index]), 0.0), 1.0
        )


def fit_language_model(
    train_df: DataFrame, space: HypervectorSpace = HypervectorSpace()
) -> LanguageModel:
    """Fit one prototype per ``lang`` value from the full ``text`` of all its rows.

    Rows with a null language or no letters are ignored. Rows are not deduplicated.
    """

    def compute_profiles(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        for language in batch["lang"].unique():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                trigrams = np.concatenate(
                    [trigrams_of(text) for text in texts.to_pylist()]
                )
                yield language.as_py(), space.weighted_profile(
                    *np.unique(trigrams, return_counts=True)
                )

    labelled_df = train_df.filter(F.col("lang").isNotNull())
    sums = sum_vectors(
        labelled_df.select(
            sanitized_text("lang").alias("lang"), sanitized_text().alias("text")
        ),
        compute_profiles,
    )
    prototypes = {
        language: total / np.linalg.norm(total)
        for language, total in sums.items()
        if total.any()
    }
    return LanguageModel(space, tuple(prototypes), np.array(list(prototypes.values())))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity, 0 to 1) to every row, using only ``text``.

    The result is "und" and 0 if the text is null or has no letters, or if the model has no
    languages. Texts are never truncated. Ties go to the language that sorts first by name.
    """

    def predict_batch(texts: pa.Array) -> dict[str, tuple]:
        return dict(
            zip(LANGUAGE_SCHEMA.names, zip(*map(model.predict, texts.to_pylist())))
        )

    return with_text_fields(docs, predict_batch, LANGUAGE_SCHEMA)


def trigrams_of(text: str) -> np.ndarray:
    """Extract lower-case letter trigrams, repeating each by the rounded square root of its count.

    Square-root scaling makes a passage contribute to the profile's squared norm in proportion to its
    length: a long text outweighs a short quotation, and one frequent word cannot dominate a prototype.
    Each run of non-letters collapses to a single separator.
    """
    letters = _letter_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    is_letter = letters > 0
    letters = letters[np.append(True, is_letter[1:] | is_letter[:-1])].astype(np.int64)
    occurrences = letters[:-2] << _SHIFTS[0] | letters[1:-1] << _SHIFTS[1] | letters[2:]
    trigrams, counts = np.unique(occurrences, return_counts=True)
    return trigrams.repeat(np.rint(np.sqrt(counts)).astype(np.int64))


@cache
def _letter_table() -> np.ndarray:
    """Build a lookup table from each code point to its lower-case form, or to 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(char.lower()[0]) if char.isalpha() else 0 for char in characters], np.int32
    )


@lru_cache(maxsize=2**14)
def _rotated_letter_vectors(space: HypervectorSpace, letter: int) -> np.ndarray:
    """Return a letter's vector rotated for the first, second and third trigram positions."""
    random_bytes = hashlib.shake_128(f"{space.seed}:{letter}".encode()).digest(
        space.dimensions // 8
    )
    vector = np.frombuffer(random_bytes, np.uint64)
    return np.stack([np.roll(vector, shift) for shift in (2, 1, 0)])
