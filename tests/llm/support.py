"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "doc_key",
    "content",
    "core",
    "start",
    "count",
    "copies",
    "group",
    "bucket",
    "fingerprint",
    "places",
    "term",
    "word",
    "position",
    "size",
    "row",
    "votes",
    "band",
    "tilt",
    "spans",
    "a.b",
)

SYLLABLES = {
    "north": "sk al ur fj or dh yr ve ik".split(),
    "south": "ma lo ni ta pe co gu zi ba".split(),
    "east": "жи да ко лу ря вы ше".split(),
}


def generate_text(seed: int, num_words: int, language: str = "south") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        table(spark, DOCUMENTS_SCHEMA, rows).repartition(3).select("*", *extra_columns)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long text, null IDs, and duplicate IDs and rows."""
    duplicate_row = (9001, generate_text(901, 80), "south", "b")
    return [
        (9000, None, None, None),
        duplicate_row,
        duplicate_row,
        (9001, generate_text(902, 70), None, "a"),
        (None, generate_text(903, 60), "south", None),
        (None, generate_text(904, 60), "south", "a"),
        (9002, "", "north", "a"),
        (9003, " \t\n ", "north", "b"),
        (9004, "Émile’s ÉTÉ, 12 € 😀", None, "b"),
        (9005, generate_text(905, 60_000), "south", "c"),
    ]


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
