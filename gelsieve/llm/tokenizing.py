"""Encode texts as token IDs using a `tokenizers` file, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gelsieve.llm import words
from gelsieve.llm.words import TokenizedTexts

# A Python worker clears its cache of encoded words once it exceeds either limit.
MAX_REMEMBERED_WORDS = 1_000_000
MAX_REMEMBERED_IDS = 8_000_000

_PLAIN_LETTERS = "".join(
    chr(code) for code in (*range(128), *range(192, 256)) if chr(code).isalpha()
)

_SPACE, _OTHER_ASCII, _LETTER, _NOT_ASCII = range(4)
_BYTE_KINDS = bytes(
    (
        _SPACE
        if byte in words.WHITE_SPACE
        else _LETTER if chr(byte).isalpha() else _OTHER_ASCII
    )
    for byte in range(128)
) + bytes([_NOT_ASCII] * 128)

# Tokenizer pipeline steps under which no token spans a word and the whitespace after it.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CUTTING_STEPS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_NEUTRAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition and its end-of-document token ID, serialized with the tasks that use it.

    No special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, directory: str | None = None) -> Encoder:
        """Load a tokenizer JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and the text offsets."""
        ids, offsets = _get_caching_tokenizer(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """A tokenizer that caches the token IDs of each word it encodes."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.cuts_at_word_ends = _supports_wordwise_encoding(json.loads(definition))
        plain_chars = f" {_PLAIN_LETTERS}" if self.cuts_at_word_ends else ""
        self.spelling = {
            ord(character): self._spelled(character) for character in plain_chars
        }
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = words.concat_utf8(texts)
        is_start = np.zeros(len(data), bool)
        if self.cuts_at_word_ends:
            is_start[_safe_split_points(data)] = True
        pieces = TokenizedTexts.cut(data, text_offsets, is_start)
        cache_indices = self._entries(pieces.vocabulary)
        starts = self.bounds[cache_indices]
        sizes = (self.bounds[cache_indices + 1] - starts)[pieces.ids]
        return (
            self.ids[words.concat_ranges(starts[pieces.ids], sizes)],
            words.sizes_to_offsets(sizes)[pieces.bounds],
        )

    def _entries(self, wanted: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self.words) > MAX_REMEMBERED_WORDS or len(self.ids) > MAX_REMEMBERED_IDS:
            self._forget()
        positions = pc.index_in(self.words, value_set=wanted).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(wanted), -1)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            wanted.take(misses), f"^ ?[{_PLAIN_LETTERS}]+$"
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self.cuts_at_word_ends
        for indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_any),
        ):
            cache_indices[indices] = len(self.words) + np.arange(len(indices))
            self._learn(wanted.take(indices), encode)
        return cache_indices

    def _learn(self, new_words: pa.Array, encode: Callable[[str], list[int]]) -> None:
        ids, ends = array("i"), array("q")
        for word in new_words.to_numpy(zero_copy_only=False):
            ids.fromlist(encode(word))
            ends.append(len(ids))
        self.words, self.bounds, self.ids = (
            pa.concat_arrays([self.words, new_words]),
            np.append(self.bounds, len(self.ids) + np.asarray(ends)),
            np.append(self.ids, np.asarray(ids)),
        )

    def _encode_any(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_plain(self, word: str) -> list[int]:
        """Encode a run of plain letters directly with the model, since pre-tokenization never splits it."""
        return [
            token.id for token in self.model.tokenize(word.translate(self.spelling))
        ]

    def _spelled(self, character: str) -> str:
        """Apply the normalizer and pre-tokenizer to a character."""
        normalizer = self.tokenizer.normalizer
        normalized = normalizer.normalize_str(character) if normalizer else character
        return "".join(
            piece
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)


@lru_cache(maxsize=1)
def _get_caching_tokenizer(definition: str) -> _CachingTokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingTokenizer(definition)


def _safe_split_points(data: bytes) -> np.ndarray:
    """Return byte offsets that no token spans.

    They lie before ASCII whitespace that follows other characters, between a Latin letter and ASCII
    punctuation or digits, and between a single line break and a Latin letter.
    """
    byte_classes = words.classify_bytes(data, _BYTE_KINDS)
    candidates = (
        np.flatnonzero(
            (byte_classes[:-1] > byte_classes[1:]) & (byte_classes[1:] < _LETTER)
        )
        + 1
    )
    padded = np.frombuffer(b"   " + data + b" ", np.uint8)
    prev3, prev2, prev1, current, following = (
        padded[shift:][candidates] for shift in range(5)
    )
    class_table = np.frombuffer(_BYTE_KINDS, np.uint8)

    # In UTF-8, all non-ASCII whitespace is C2 plus one byte, or E1 to E3 plus two bytes.
    after_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    # C3 is the lead byte of the accented Latin letters, but also of the multiplication and division signs.
    after_letter = (class_table[prev1] == _LETTER) | (prev2 == 0xC3) & (
        prev1 != 0x97
    ) & (prev1 != 0xB7)
    before_letter = (class_table[following] == _LETTER) | (following == 0xC3)
    word_ends = candidates[after_letter | after_word & (class_table[current] == _SPACE)]
    return np.append(
        word_ends, candidates[after_word & (current == ord("\n")) & before_letter] + 1
    )


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether encoding word by word is known to give the same IDs. If not, texts are encoded whole."""

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    first, *rest = _stage_steps(definition["pre_tokenizer"]) or [{}]
    return (
        matches_any(first, _CUTTING_STEPS)
        and all(
            matches_any(step, _NEUTRAL_STEPS)
            for step in _stage_steps(definition["normalizer"]) + rest
        )
        and all(token["special"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )


def _stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]
