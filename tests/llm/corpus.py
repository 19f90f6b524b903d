"""Helpers for building small edge-case corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh".split(),
    "de": "sch ung ein ber keit lich ver zu ö ü ß ach pf ge".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть ще жи".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "12 34 --- 56",
    "ÉCOLE İstanbul ǅ \u00a0\u2028 ＡＢ",
    "nul\x00 byte \x1c\x1f\x85 \N{CLOUD}\N{THUMBS UP SIGN} 天気 e\u0301",
    "it's <|endoftext|> we'LL   aaaaaaa \n \n",
]
# Names that collide with the operators' internal columns, plus one that requires quoting.
COLLIDING_COLUMNS = [
    "_helper0",
    "_HELPER1",
    "doc_key",
    "row",
    "line",
    "key",
    "count",
    "block",
    "root",
    "a.b`c",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random words of one to four syllables, favoring syllables listed earlier in `SYLLABLES`."""
    syllables = SYLLABLES[lang]
    weights = [1 / (2 + rank) for rank in range(len(syllables))]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame with `doc_id`, `text` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def make_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return rows for `texts` and `EDGE_CASE_TEXTS`, plus a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    return rows + [rows[0], (1, texts[2]), (None, texts[3]), (None, None)]


def add_colliding_columns(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `COLLIDING_COLUMNS` and `extra_columns`, each filled with its own name as a literal."""
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in [*COLLIDING_COLUMNS, *extra_columns])
    )


def check_and_collect_rows(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the colliding columns passed through unchanged, then return `columns` as sorted rows."""
    records = result_df.toArrow().to_pylist()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(record[name] == name for record in records for name in COLLIDING_COLUMNS)
    return sort_rows(tuple(record[name] for name in columns) for record in records)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
