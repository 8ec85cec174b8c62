"""Small synthetic corpora for the tests."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from specloom.operators.frames import create_small_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ble wh".split(),
    "de": "sch ung ein ver keit ä ü ß pf tz lich ge ach".split(),
    "ru": "ст но то на ен ов ни ра во ко щ ж ы".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc row data payload spans kept key rank count first leader fingerprint matches length offset position
    template words label score ids address host path rule node digest copies a.b
""".split()


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank, non-ASCII and very long texts, a duplicate row, and one id with two texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "?! 42"),
        (904, "研究所 🦉 İstanbul ǅ\x00"),
        (905, generate_text("long", 40_000)),
        (906, "x" * 3000),
        *[(907, generate_text("twice", 60))] * 2,
        (908, generate_text("one", 50)),
        (908, generate_text("other", 50)),
        (None, generate_text("anonymous", 50)),
        (None, None),
        (-(2**63), "smallest id"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{name}.parquet"))
        .select(columns)
        .to_pylist()
    ]
