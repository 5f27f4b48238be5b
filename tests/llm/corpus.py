"""Synthetic test documents and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillscope.functions.frames import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "  two\twords\n",
    "no\u00a0break\u2003space\x85 and \x1c controls \x00",
    "Éé ßẞ İı 漢字 🛒🛒 e\u0301",
    "it's they'RE we'll 'd 12,345.6 a1b2 ... !!\n\n\n  x  \n y\n",
    "a <|endoftext|> b<|endoftext|><|endoftext|>c  <|endoftext",
    "x" * 5000,
    "la " * 400,
]

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "id row count hash size n_words kept measures salt _0 a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    letters = "etaoinshrdlu"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text((seed, i), 1)
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").translate(_LOWER) if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text, lower=True)
    return set(windows(words, min(5, len(words)))) if words else set()


def is_jaccard_similar(left: set, right: set, threshold_percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def brute_force_components(
    nodes: Iterable, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {node: node for node in nodes}
    for left, right in combinations(roots, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            low, high = sorted((roots[left], roots[right]))
            roots.update({node: low for node, label in roots.items() if label == high})
    return roots
