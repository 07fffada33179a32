"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string"
SYLLABLES = ["ka", "lo", "mi", "Ne", "ru", "sé", "to", "Üb", "vi", "za", "pe", "dor"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "body doc_rank text_key row size chunk host kept lines name position place tie count label "
    "node band score target source_key a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, words_per_line: int = 0) -> str:
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 6))) for _ in range(n_words)
    ]
    width = words_per_line or n_words or 1
    return "\n".join(
        " ".join(tokens[start : start + width]) for start in range(0, n_words, width)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple]:
    """Build regular documents plus duplicates, nulls, blanks, repeated rows and ids, and long texts."""
    base_text = generate_text(1, 120, 15)
    passage = generate_text(2, 60)
    rows = [
        (100 + n, generate_text(100 + n, 40 + 13 * n, 9), f"site{n % 3}")
        for n in range(12)
    ]
    return rows + [
        (1, base_text, "site0"),
        (2, base_text, "site1"),
        (2, base_text, "site1"),
        (3, base_text.replace("k", "K"), None),
        (4, base_text.replace("é", "É"), "site0"),
        (5, mutate_text(base_text, 5, 1), "site2"),
        (None, base_text, "site2"),
        (None, generate_text(3, 70), None),
        (None, None, None),
        (6, None, "site0"),
        (7, "", ""),
        (8, " \t\n\x0b\x0c\r ", "site1"),
        (9, "one", "site1"),
        (10, "One  two\n", "site1"),
        (11, "one two", "Zürich"),
        (12, f"{generate_text(4, 30)} {passage} {generate_text(5, 30)}", "site0"),
        (12, f"{generate_text(6, 55)}\n{passage}", "site0"),
        (-13, f"{passage}\n\n{generate_text(7, 20)}\r\n", "site2"),
        (14, "nul\x00 byte\x00\x00 no break wide　space \U0001f600 İ K", "site2"),
        (15, "again " * 3000, "site0"),
        (16, "x" * 40_000, "site1"),
        (2**62, generate_text(8, 12_000, 200), "site0"),
        (2**62 + 1, mutate_text(generate_text(8, 12_000, 200), 9, 20), "site1"),
    ]


def table(spark, rows: list[tuple], n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with extra columns to test operators for name collisions."""
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(n_partitions)
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def doc_id_sort_key(doc_id: int | None) -> int:
    return 2**63 - 1 if doc_id is None else doc_id
