"""Batch text encoding with a cache, so that each distinct word is tokenized only once.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the splits.
This module splits texts only where that regex is guaranteed to split too, so concatenating the
token ids of the pieces gives exactly the token ids of the full text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillscope.llm.batches import to_binary_array, get_text_buffers
from tillscope.llm.words import in_range, is_whitespace, lower_ascii, hash_spans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Use larger slices than usual: the fraction of distinct pieces drops as the slice grows.
TEXT_SLICE_BYTES = 2**21

# These limits cap the encoded piece cache at about 100 MB per worker.
CACHE_MAX_ENTRIES = 3 * 2**19
CACHE_MAX_BYTES = 2**25
CACHE_SLOT_BITS = 22

# An optional space followed by Latin or Cyrillic letters, which the pre-tokenizer never splits.
SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"


def byte_alphabet() -> np.ndarray:
    """Map bytes to code points: printable Latin-1 to itself, the rest to U+0100 onwards."""
    is_remapped = np.array(
        [not chr(byte).isprintable() or chr(byte) == " " for byte in range(256)]
    )
    return np.where(is_remapped, 0xFF + np.cumsum(is_remapped), np.arange(256)).astype(
        "<u2"
    )


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE file under `$TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def read_tokenizer(path: str) -> dict[str, Any]:
    """Load a `tokenizer.json` and validate that it describes plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec


def _find_safe_split_offsets(
    bounds: np.ndarray, data: np.ndarray, special_tokens: Sequence[str]
) -> np.ndarray:
    """Find splits between texts, after ASCII words, before whitespace and after single newlines."""
    is_split = np.zeros(len(data) + 1, bool)
    is_letter = in_range(lower_ascii(data), "a", "z")
    is_space = is_whitespace(data)
    is_ascii = data < 0x80
    # In UTF-8, non-ASCII whitespace is C2 plus one byte, or E1 to E3 plus two bytes.
    two_byte_lead = data == 0xC2
    three_byte_lead = in_range(data, "\xe1", "\xe3")
    is_visible = (data > ord(" ")) & ~two_byte_lead & ~three_byte_lead
    is_visible[1:] &= ~two_byte_lead[:-1]
    is_visible[2:] &= ~three_byte_lead[:-2]
    is_split[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
    )
    is_split[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    for token in map(str.encode, special_tokens):
        for match in re.finditer(re.escape(token), data.data):
            # An overlapping match may take precedence, so suppress splits past this one too.
            is_split[match.start() + 1 : match.end() + len(token)] = False
    is_split[bounds] = True
    return np.flatnonzero(is_split)


class _ByteStringPool:
    """An append-only, fixed-size buffer of byte strings. Entry 0 is empty."""

    def __init__(self) -> None:
        self._data = np.empty(CACHE_MAX_BYTES, np.uint8)
        self._bounds = np.zeros(CACHE_MAX_ENTRIES + 1, np.int64)
        self.count = 1

    def has_room(self, values: pa.Array) -> bool:
        size = self._bounds[self.count] + values.total_values_length
        return size <= CACHE_MAX_BYTES and self.count + len(values) <= CACHE_MAX_ENTRIES

    def append(self, values: pa.Array) -> None:
        bounds, data = get_text_buffers(values)
        used_bytes = self._bounds[self.count]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.count : self.count + len(bounds)] = used_bytes + bounds
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_array(self._bounds[: self.count + 1], self._data).take(indices)


class _VectorisedCache:
    """Memoizes a function on byte strings, evicting all entries when full.

    Works like a dict with whole-array lookups, in a third of the memory and a tenth of the time.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._clear()

    def _clear(self) -> None:
        self._slots = np.zeros(2**CACHE_SLOT_BITS, np.int32)
        self._keys, self._answers = _ByteStringPool(), _ByteStringPool()

    def _has_room(self, keys: pa.Array, values: pa.Array) -> bool:
        return self._keys.has_room(keys) and self._answers.has_room(values)

    def _entries(self, keys: pa.Array, slots: np.ndarray) -> np.ndarray:
        entries = self._slots[slots]
        return entries * pc.equal(self._keys.take(entries), keys).to_numpy(
            zero_copy_only=False
        )

    def __call__(self, keys: pa.Array) -> pa.Array:
        bounds, data = get_text_buffers(keys)
        slots = hash_spans(data, bounds[:-1], np.diff(bounds)) >> np.uint64(
            64 - CACHE_SLOT_BITS
        )
        entries = self._entries(keys, slots)
        # On a hash collision, probe the adjacent slot.
        collisions = np.flatnonzero((entries == 0) & (self._slots[slots] > 0))
        slots[collisions] ^= np.uint64(1)
        entries[collisions] = self._entries(keys.take(collisions), slots[collisions])

        misses = np.flatnonzero(entries == 0)
        new_keys = keys.take(misses)
        cached_values = self._answers.take(entries)
        new_values = self._compute(new_keys)
        if self._has_room(new_keys, new_values):
            self._slots[slots[misses]] = self._keys.count + np.arange(len(misses))
            self._keys.append(new_keys)
            self._answers.append(new_values)
        else:
            self._clear()
        order = np.arange(len(keys))
        order[misses] = len(keys) + np.arange(len(misses))
        return pa.concat_arrays([cached_values, new_values]).take(order)


class PieceEncoder:
    """Encodes texts using `encode_word`, which takes one word mapped to the byte-level alphabet."""

    def __init__(
        self, encode_word: Callable[[str], list[int]], spec: dict[str, Any]
    ) -> None:
        self._encode_word = encode_word
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the library's pre-tokenizer to match its definition of a Unicode letter.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._packed_ids = _VectorisedCache(self._encode_pieces)

    def _encode_mixed(self, piece: str) -> list[int]:
        ids = []
        for part in self._around_specials.split(piece):
            if part in self._specials:
                ids.append(self._specials[part])
            else:
                for word, _ in self._split(part):
                    ids += self._encode_word(word)
        return ids

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        bounds, data = get_text_buffers(pieces)
        raw_bytes = data.tobytes()
        byte_level_text = byte_alphabet()[data].tobytes().decode("utf-16-le")
        single_word_mask = pc.match_substring_regex(
            pieces.view(pa.large_string()), SINGLE_WORD_PATTERN
        )
        spans = zip(
            bounds[:-1].tolist(),
            bounds[1:].tolist(),
            np.asarray(single_word_mask).tolist(),
        )
        ids, id_offsets = [], [0]
        for start, end, is_single_word in spans:
            if is_single_word:
                ids += self._encode_word(byte_level_text[start:end])
            else:
                ids += self._encode_mixed(raw_bytes[start:end].decode(errors="replace"))
            id_offsets.append(len(ids))
        return to_binary_array(4 * np.array(id_offsets), np.array(ids, np.int32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids. Null texts are treated as empty."""
        bounds, data = get_text_buffers(texts)
        split_offsets = _find_safe_split_offsets(bounds, data, list(self._specials))
        pieces = to_binary_array(split_offsets, data).dictionary_encode()
        piece_bounds, ids = get_text_buffers(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return piece_bounds[np.searchsorted(split_offsets, bounds)] // 4, ids.view(
            np.int32
        )


@lru_cache(maxsize=1)
def library_encoder(path: str) -> PieceEncoder:
    """Return an encoder, cached per worker, that delegates single words to `tokenizers`."""
    spec = read_tokenizer(path)
    tokenize = Tokenizer.from_file(path).model.tokenize
    return PieceEncoder(lambda word: [token.id for token in tokenize(word)], spec)
