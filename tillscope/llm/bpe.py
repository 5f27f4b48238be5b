"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning its concatenated text encodes to exactly those two tokens. So instead of replaying merges,
the encoder picks the longest token compatible with the previous one and backtracks from dead ends.
Dead ends are memoized, which keeps the runtime linear in the text length, even for very long words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.llm.batches import (
    map_with_columns,
    to_binary_array,
    to_list_array,
    from_lists,
    get_text_buffers,
)
from tillscope.llm.pieces import (
    TEXT_SLICE_BYTES,
    PieceEncoder,
    byte_alphabet,
    default_tokenizer_path,
    read_tokenizer,
)

COMPATIBILITY_CACHE_SIZE = 2**16
NO_TOKEN = -1


class BacktrackingEncoder:
    """Backtracking BPE encoder with precomputed lookup tables for one vocabulary."""

    def __init__(
        self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        self._size = max(vocabulary.values()) + 1
        self._merge_rank: dict[int, int] = {}
        self._born = [-1] * self._size
        self._halves = [(NO_TOKEN, NO_TOKEN)] * self._size
        reachable = {
            text: token for text, token in vocabulary.items() if len(text) == 1
        }
        for rank, (left_text, right_text) in enumerate(merges):
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            # Skip unreachable merges, which are always preempted by an earlier merge.
            if (
                left_text in reachable
                and right_text in reachable
                and self._stay_apart(left, right, rank)
            ):
                token = reachable[left_text + right_text] = vocabulary[
                    left_text + right_text
                ]
                self._merge_rank[left * self._size + right] = self._born[token] = rank
                self._halves[token] = (left, right)

        self._length = [0] * self._size
        self._shorter = [NO_TOKEN] * self._size
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in reachable.items():
            self._automaton.add_word(text, token)
            self._length[token] = len(text)
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), NO_TOKEN
            )
        self._automaton.make_automaton()
        # The full pair table would have billions of entries, so compute and cache pairs lazily.
        self._compatible = lru_cache(COMPATIBILITY_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return whether no merge ranked before `rank_limit` crosses the boundary between two tokens.

        Undoing their merges in reverse order visits every pair that was adjacent at the boundary.
        Merges of equal rank apply left to right.
        """
        token_rank = self._born
        while self._merge_rank.get(left * self._size + right, rank_limit) >= rank_limit:
            if token_rank[left] > token_rank[right]:
                rank_limit = token_rank[left]
                left = self._halves[left][1]
            elif token_rank[right] >= 0:
                rank_limit = token_rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a word that is already mapped to the vocabulary's byte alphabet."""
        token_length = self._length
        next_prefix = self._shorter
        is_compatible = self._compatible
        longest_match = [NO_TOKEN] * (len(word) + 1)
        for end_index, token in self._automaton.iter(word):
            longest_match[end_index + 1 - token_length[token]] = token
        dead_end = bytearray(len(word) + 1)
        tokens: list[int] = []
        pos, candidate = 0, longest_match[0]
        while pos < len(word):
            if candidate == NO_TOKEN:
                dead_end[pos] = True
                last_token = tokens.pop()
                pos = pos - token_length[last_token]
                candidate = next_prefix[last_token]
            elif dead_end[pos + token_length[candidate]] or (
                tokens and not is_compatible(tokens[-1], candidate)
            ):
                candidate = next_prefix[candidate]
            else:
                tokens.append(candidate)
                pos += token_length[candidate]
                candidate = longest_match[pos]
        return tokens


@lru_cache(maxsize=1)
def _load_text_encoder(path: str) -> PieceEncoder:
    spec = read_tokenizer(path)
    raw_merges = spec["model"]["merges"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges]
    return PieceEncoder(
        BacktrackingEncoder(spec["model"]["vocab"], merges).encode, spec
    )


@lru_cache(maxsize=1)
def _load_decode_table(path: str) -> pa.LargeBinaryArray:
    """Build a binary array of token bytes indexed by id, with a trailing empty entry for unknown ids."""
    spec = read_tokenizer(path)
    char_to_byte = {
        character: byte for byte, character in enumerate(byte_alphabet().tolist())
    }
    token_bytes = {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    for text, token in spec["model"]["vocab"].items():
        if token not in token_bytes:
            token_bytes[token] = text.translate(char_to_byte).encode("latin-1")
    entries = [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)]
    return pa.array(entries, pa.large_binary())


def _decode(id_lists: pa.ListArray, decode_table: pa.LargeBinaryArray) -> pa.Array:
    bounds, ids = from_lists(id_lists)
    empty_index = len(decode_table) - 1
    indices = np.where((ids >= 0) & (ids < empty_index), ids, empty_index).astype(
        np.int32, copy=False
    )
    token_bounds, data = get_text_buffers(decode_table.take(indices))
    texts = to_binary_array(token_bounds[bounds], data)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full `text`, returning the `keep` columns and the token `ids`.

    The ids match the tokenizers library with `add_special_tokens=False`; a special token that
    appears literally in the text maps to its id. Null text yields an empty list, and runtime is
    linear in text length. Rows are encoded independently without a shuffle, so duplicate rows and
    null document ids are preserved and empty input returns no rows. Other columns are not read.
    The tokenizer file must be available at `tokenizer_path` on every executor.
    """
    path = tokenizer_path or default_tokenizer_path()

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*_load_text_encoder(path).encode(texts))]

    return map_with_columns(
        docs_df, keep, ["text"], encode_batch, "ids array<int>", TEXT_SLICE_BYTES
    )


def decode(
    encoded_df: DataFrame,
    tokenizer_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's `ids`, including special tokens, returning the `keep` columns and `text`.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD. Lists are never truncated, and empty input returns no rows.
    """
    path = tokenizer_path or default_tokenizer_path()
    return map_with_columns(
        encoded_df,
        keep,
        ["ids"],
        lambda ids: [_decode(ids, _load_decode_table(path))],
        "text string",
    )
