"""Batch text encoding with a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tiercast.llm.arrays import to_binary_array, sizes_to_offsets, flatten_bytes, ranges

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 64
_PIECES_PER_CALL = 512
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Encoder:
    """A tokenizer wrapper that returns flat arrays without adding special tokens, truncating or padding.

    Byte-level BPE never merges across word boundaries, so for those vocabularies texts are split into *pieces* at word
    ends, and each distinct piece is encoded once and cached. The token ids are the same as for the full text. Other
    vocabularies encode full texts directly.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_plain_byte_level_bpe(json.loads(definition))
        self._memo: dict[bytes, bytes] = {}
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            token_lengths[token_id] = len(token.content.encode())
        self.largest_id = max(token_lengths)
        self._token_bytes = np.array(
            [token_lengths.get(token_id, 0) for token_id in range(self.largest_id + 1)]
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        if not self._by_pieces:
            return _flatten(
                [encoding.ids for encoding in self._encode_whole(texts)], np.uint32
            )
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = _find_piece_offsets(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        encoded, encoded_offsets = flatten_bytes(
            pa.array(self._recall(pieces.dictionary), pa.large_binary())
        )
        piece_indices = pieces.indices.to_numpy()
        token_counts = (np.diff(encoded_offsets) // 4)[piece_indices]
        ids = encoded.view(np.uint32)[
            ranges((encoded_offsets // 4)[piece_indices], token_counts)
        ]
        return (
            ids,
            sizes_to_offsets(token_counts)[
                np.searchsorted(piece_offsets, text_offsets)
            ],
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts, token ends and text boundaries as character offsets into the concatenated texts.

        A token that contains only part of a multi-byte character spans the whole character.
        """
        data, text_offsets = flatten_bytes(texts)
        byte_to_char = sizes_to_offsets(data & 0xC0 != 0x80)
        if self._by_pieces:
            token_offsets = sizes_to_offsets(self._token_bytes[self.ids(texts)[0]])
            return (
                byte_to_char[token_offsets[:-1] + 1] - 1,
                byte_to_char[token_offsets[1:]],
                byte_to_char[text_offsets],
            )
        spans, row_offsets = _flatten(
            [encoding.offsets for encoding in self._encode_whole(texts)], (np.int64, 2)
        )
        spans += np.repeat(byte_to_char[text_offsets[:-1]], np.diff(row_offsets))[
            :, None
        ]
        return spans[:, 0], spans[:, 1], byte_to_char[text_offsets]

    def _encode_whole(self, texts: pa.Array) -> list:
        return self._tokenizer.encode_batch(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )

    def _recall(self, distinct_pieces: pa.Array) -> list[bytes]:
        """Return each piece's token ids as raw bytes, encoding any cache misses.

        The cache never evicts: it keeps the first short pieces seen, which tend to include the most frequent ones.
        """
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._memo.get, pieces))
        cache_misses = [position for position, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            positions = cache_misses[start : start + _PIECES_PER_CALL]
            uncached_pieces = [pieces[position] for position in positions]
            for position, piece, ids in zip(
                positions, uncached_pieces, self._encode_pieces(uncached_pieces)
            ):
                encoded[position] = ids
                if (
                    len(self._memo) < _MAX_CACHED_PIECES
                    and len(piece) <= _MAX_CACHED_PIECE_BYTES
                ):
                    self._memo[piece] = ids
        return encoded

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        sequence = [piece.decode() for piece in pieces]
        encoding = self._tokenizer.encode_batch_fast(
            [sequence], is_pretokenized=True, add_special_tokens=False
        )[0]
        ids = np.array(encoding.ids, np.uint32)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(np.array(list(map(len, pieces)))),
        )
        id_bytes = ids.tobytes()
        return [
            id_bytes[start:stop] for start, stop in pairwise((4 * offsets).tolist())
        ]


def broadcast_encoder(
    spark: SparkSession, vocabulary: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast the vocabulary and return a getter for a per-worker encoder, cached for the broadcast's lifetime.

    ``vocabulary`` is a local file path and defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    """
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    vocab_broadcast = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in vocab_broadcast.value:
            # Disable tokenizer parallelism by default, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            vocab_broadcast.value["encoder"] = Encoder(
                vocab_broadcast.value["definition"]
            )
        return vocab_broadcast.value["encoder"]

    return get_encoder


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE, where tokens cover each byte exactly once and split before whitespace."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "unk_token",
    )
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in definition.get("added_tokens", [])
        )
    )


def _find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and before each space or newline known not to follow whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _flatten(rows: list[list], dtype) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(rows), dtype), sizes_to_offsets(
        np.array([len(row) for row in rows], np.int64)
    )
