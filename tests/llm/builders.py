"""Builders for the small corpora used in text operator tests. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabpulse.schemas import LONG, STRING, schema
from tests.builders import make_df

DOCUMENT_SCHEMA = schema(doc_id=LONG, text=STRING)
# Column names that the operators also use internally.
COLLIDING_COLUMN_NAMES = (
    "row shard node size count label word recipient start score n_words other_2".split()
)

SYLLABLES = {
    "aa": "ka ki ku ta te to na ni mo ra shi".split(),
    "bb": "sch ung ein ver berg ich keit zu ö ß".split(),
    "cc": "ción que los ado ñe ez ía del rro".split(),
    "dd": "пра ви ло ска ми ной тель ко да".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Leading and trailing \n",
    "no break space   x  　y \x85 \x1c z\x00",
    "it's I'LL they've 'll '' 12345 ٣٤ x² a_b-c...",
    "日本語のテキスト 🙂🙂 é ▁ İstanbul �",
    "spelled <|endoftext|> out",
    "a  b   c\n\n d \n\te ",
    "x" * 3000,
    " " * 300 + "far",
]


def words(rng: Random, num_words: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    """Generate random words and group them into sentences."""
    tokens = words(rng, num_words, language)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned (doc_id, text) DataFrame with extra columns to test name collisions."""
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)
    return docs_df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMN_NAMES})


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Assign descending ids to ``texts`` and the edge cases, then add a duplicate and a null-id row."""
    rows = [(500 - 3 * i, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    return [*rows, rows[0], (None, rows[1][1])]


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)
