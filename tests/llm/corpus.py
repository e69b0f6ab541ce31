"""Small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka lo mi nu pe ri sto vak".split(),
    "south": "ção dé fa gui lha mo qué zé".split(),
    "east": "да жи ко ло ми ну ра ще".split(),
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    bits block bucket bytes cell component_id grade ids item_id kept key label n_tokens position
    rank result row score seed severity shard signature size slot start strength version words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "x",
    "12 34.5 !!",
    "It's we'll they'RE 'tis ''s  'd\t'm'",
    "two  blanks   \n\n tail  ",
    "naïve café İstanbul ΟΔΟΣ ǅ ẞ",
    "日本語のテキスト、句読点。",
    "😀\ufe0f 👩\u200d👩\u200d👧 \U0001e4d0\U00016ea0",
    "nul\x00byte \x1c\x1f \x85\xa0\u2028\u3000\ufeff end",
    "<|endoftext|>a <|endoftext|> b<|endoftext|><|startoftext|><|ENDOFTEXT|>'s <|endof",
    "text|> " + "a" * 1001 + " " + "ab" * 700 + " " * 300,
]


def words(chance: random.Random, n: int, language: str = "north") -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES[language], k=chance.randint(1, 4)))
        for _ in range(n)
    ]


def prose(chance: random.Random, n: int, language: str = "north") -> str:
    tokens = words(chance, n, language)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, n, 9)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of `(doc_id, text)` rows plus extra columns that operators must ignore."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def labels(spark: SparkSession, rows, label_type: str = "int") -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id bigint, label {label_type}"
    ).coalesce(2)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows for the edge-case texts plus a very long text, a duplicate and a null id."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, prose(random.Random(9), 40_000)], first_id)
    )
    return [*rows, rows[6], (None, "Kalo mi nu, without an id.")]


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
