"""Split batches of texts into words, and hash words and word sequences."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiercast.llm.arrays import flatten_bytes, ranges

_SPACE = ord(" ")
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _make_translation_table(separators: str, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


PRESERVE_CASE = _make_translation_table(string.whitespace, fold_case=False)
ASCII_LOWER = _make_translation_table(string.whitespace, fold_case=True)
_NO_PUNCTUATION = _make_translation_table(
    string.whitespace + string.punctuation, fold_case=False
)


@dataclass(frozen=True)
class Words:
    """The words of a batch. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds each text's word offsets."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, processing it in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        head_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64_mix(head_blocks + lengths.view(np.uint64) * _GOLDEN_RATIO)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        offsets = 8 * ranges(1, n_tail_blocks)
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            splitmix64_mix(splitmix64_mix(tail_blocks) + offsets.view(np.uint64)),
        )
        return hashes


def split_words(texts: pa.Array, translation_table: bytes = PRESERVE_CASE) -> Words:
    """Apply ``translation_table`` to each text's bytes and split the result on spaces."""
    raw_bytes, text_offsets = flatten_bytes(texts)
    data = raw_bytes.tobytes().translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lower-case words without punctuation, so that comparisons ignore formatting."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        _NO_PUNCTUATION,
    )


def rabin_karp(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of each sequence ``hashes[start:end]``. ``base`` must be odd.

    The rolling hash is computed from a single prefix sum, so each sequence takes constant time regardless of length.
    """
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    prefix_sums = np.cumulative_sum(hashes * inverse_powers, include_initial=True)
    return splitmix64_mix((prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
