"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Callable, Hashable, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

from cutline.sources.tables import get_table_uri

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "row",
    "node",
    "score",
    "n_words",
    "repeated",
    "lines",
    "task",
    "odd.name",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ß".split()


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    lengths = rng.choices(range(1, 5), k=n_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def edited(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls, duplicate IDs and rows, and empty, blank, long or Unicode text."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\r\v\f "),
        (1004, "One"),
        (1005, "É é x　你好，世界。\x00 🙂 <|endoftext|> It's\r\n\nİ"),
        (1006, generate_text(1006, 30_000)),
        *[(1007, generate_text(1007, 120))] * 2,
        (1007, generate_text(1008, 30)),
        (None, generate_text(1009, 40)),
        (None, None),
        (-(2**63), generate_text(1010, 25)),
        (2**63 - 1, generate_text(1011, 25)),
    ]


def table(spark, rows: Sequence[tuple], schema: str = "doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], arrow_types[type_name])
        for i, (name, type_name) in enumerate(fields)
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        get_table_uri(data_dir, table_name), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def words_of(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_TABLE) if lower else text
    )


def find_connected_components(
    items: Sequence[Hashable], are_linked: Callable
) -> list[int]:
    """Label each item with the lowest index in its connected component, by brute force."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and are_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def levenshtein(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for diagonal, up, target_char in zip(prev_row, prev_row[1:], target):
            row.append(
                min(diagonal + (source_char != target_char), up + 1, row[-1] + 1)
            )
    return row[-1]
