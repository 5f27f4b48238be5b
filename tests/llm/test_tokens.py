"""Test BPE encoding, decoding and the compressed token store against the tokenizers library."""

from __future__ import annotations

import random
from itertools import accumulate, chain, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import collect_by_key, collect_tuples
from tillscope.llm import bpe, grammar, token_files
from tillscope.llm.pieces import default_tokenizer_path, read_tokenizer

# Fragments that, when concatenated, exercise the boundaries of the pre-tokenizer's split pattern.
WHITESPACE_CHARS = "  \n\n\t\r\u00a0\u2003\u2028\u3000\u1680\x85\x1c"
FRAGMENTS = [*WHITESPACE_CHARS, *"'sStd1.é漢🛒²’", "<|endoftext|>", "the"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_path())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_and_decoded_texts_match_reference_tokenizer(spark, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text("long", 100_000),
        generate_text("glued", 20_000).replace(" ", ""),
    ]
    texts += [character * count for character in "a=.0 " for count in range(1, 70)]
    encoded_df = bpe.encode(documents(spark, texts))
    actual = collect_by_key(
        bpe.decode(encoded_df, keep=["doc_id", "ids"]), "ids", "text"
    )
    assert actual == {
        doc_id: (reference_token_ids(library, text), text or "")
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_encoder_matches_reference_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 8:
            tokens.append("".join(pair))
            merges.append(pair)
    vocabulary = {text: token_id for token_id, text in enumerate(tokens)}
    encoder = bpe.BacktrackingEncoder(vocabulary, merges)
    reference_model = models.BPE(vocabulary, merges)
    for _ in range(200):
        word = "".join(rng.choices("aab", k=rng.randint(1, 40)))
        assert encoder.encode(word) == [
            token.id for token in reference_model.tokenize(word)
        ]


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(
    spark, library
):
    rng = random.Random(1)
    id_lists = [rng.choices(range(300), k=20) for _ in range(200)] + [
        [50256, 99999, 64],
        [],
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, 64, -5])]
    expected = {
        doc_id: library.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(id_lists)
    }
    decoded_df = bpe.decode(table(spark, rows, "doc_id long, ids array<int>"))
    assert collect_by_key(decoded_df, "text") == expected | {-1: "", -2: "a"}


def test_encoding_preserves_duplicate_rows_null_ids_and_selected_columns(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, "a", None)] * 2 + [(None,) * 3], DOCUMENTS_SCHEMA)
    )
    encoded_df = bpe.encode(
        docs.withColumnRenamed("id", "ids"), keep=["doc_id", "a.b", "ids"]
    )
    assert collect_tuples(encoded_df) == [
        (1, "a.b", [64]),
        (1, "a.b", [64]),
        (None, "a.b", []),
    ]
    assert bpe.encode(docs.limit(0)).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer(default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k"))


@pytest.mark.parametrize("alphabet", [1, 2, 30, 200_000])
def test_grammar_compression_round_trips_documents_and_arbitrary_ranges(alphabet):
    rng = np.random.default_rng(alphabet)
    ids = np.concatenate(
        [rng.integers(0, alphabet, 120_000), np.tile(np.arange(500), 20)]
    )
    bounds = np.unique([0, 1, 2, *rng.integers(0, len(ids), 40), len(ids)])
    compressed = grammar.compress(ids, bounds)
    assert compressed.document_bounds().tolist() == bounds.tolist()
    assert len(compressed.sequence) < len(ids) - 8000
    for start, stop in [
        *pairwise(bounds),
        *np.sort(rng.integers(0, len(ids), (20, 2))),
    ]:
        assert np.array_equal(compressed.expand(start, stop), ids[start:stop])


def test_store_supports_full_document_range_and_token_range_reads(
    cluster_like, library, tmp_path
):
    spark = cluster_like
    path = str(tmp_path / "tokens")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        *(generate_text(i % 9, 60) for i in range(150)),
    ]
    rows = [(7 * i - 50, text, None) for i, text in enumerate(texts)]
    docs = table(
        spark, [*reversed(rows), rows[3], (None, "nameless", None)], DOCUMENTS_SCHEMA
    )
    token_files.write_tokens(with_conflicting_columns(docs), path, shard_tokens=2000)

    id_lists = [[*reference_token_ids(library, text), 0] for text in texts]
    starts = accumulate(map(len, id_lists), initial=0)
    expected = [(row[0], start, ids) for row, start, ids in zip(rows, starts, id_lists)]
    assert sorted(collect_tuples(token_files.read_documents(spark, path))) == expected
    assert (
        sorted(collect_tuples(token_files.read_documents(spark, path, 90, 300)))
        == expected[20:51]
    )

    all_ids = list(chain(*id_lists))
    for start, stop in [(3, 9), (len(all_ids) - 9000, len(all_ids) + 5), (8, 8)]:
        chunks = sorted(
            collect_tuples(token_files.read_token_range(spark, path, start, stop))
        )
        assert [token for _, ids in chunks for token in ids] == all_ids[start:stop]


def test_empty_table_produces_empty_store(spark, tmp_path):
    token_files.write_tokens(documents(spark, []), str(tmp_path / "tokens"))
    assert token_files.read_documents(spark, str(tmp_path / "tokens")).collect() == []
