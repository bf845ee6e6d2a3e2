"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba co di fu ga he ji ko lu ma ne pi ro su tä vé".split()
_COMMON_WORDS = "the of and to in is that with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "\0nul\0 bytes \0\0",
    "ÀÉÎ İstanbul ΟΔΟΣ. 漢字　かな 😀 é a  b    c",
    "z" * 3000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no passages."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        words = [
            (
                rng.choice(_COMMON_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def make_documents(
    spark: SparkSession, rows: list[tuple], clashing: tuple[str, ...] = ()
) -> DataFrame:
    """Build a multi-partition `(doc_id, text)` DataFrame, plus a column per `clashing` name."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return df.withColumns({name: lit("extra") for name in clashing})


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign IDs to the texts and add edge cases, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_prose(9001, 60)),
        (None, generate_prose(9002, 60)),
    ]
