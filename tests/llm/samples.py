"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df_from_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two\twords ",
    "no\u00a0break\u2003spaces\x1care\x85not\u3000white",
    "ÉCOLE école İstanbul ß 😀😀 𝒳 e\u0301 \x00 nul",
    "日本語のテキストです。\n二行目。",
    "line\nline\n\n \nline\r\nline",
    "▁literal ▁marks <s></s> <|endoftext|> \\ \ufffd",
]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id label size bucket digest signals votes quality kept draw threshold plan place word bits "
    "host layout page blocks tokens run features section component_id odd.name"
).split()


def prose(seed: int, word_count: int = 120) -> str:
    """Generate one sentence per line from random pseudo-words and English stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

    def generate_word(index: int) -> str:
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = (
            rng.choice(("the", "of", "and", "to"))
            if rng.random() < 0.3
            else pseudo_word
        )
        return word + (".\n" if index % 15 == 14 else " ")

    return "".join(map(generate_word, range(word_count))).rstrip(".\n ") + "."


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_df_from_tuples(spark, "doc_id bigint, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_sliced_string_array(texts: Iterable[str | None]) -> pa.Array:
    """Return the texts as a slice of a larger Arrow array, as a Spark task receives them."""
    return pa.array(["before", *(text or "" for text in texts)], pa.string())[1:]


def read_fixture_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[0]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
