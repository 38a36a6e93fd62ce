"""Builders for small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cabgrid.llm.queries import VOCABULARY
from cabgrid.llm.tokenizer import vocabulary_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

SYLLABLES = {
    "aa": "ka lo mi su te na ri po he yu wa zo".split(),
    "bb": "str öck ung sch ätz ber gen hin dür aus".split(),
    "cc": "да ни ко ру же то ми ла вы сё".split(),
    "zz": "xq jv qz fx vq jx zq qf xv".split(),
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row key content node number weight group block lot queue result length vector c0 extra_5 a.b"
).split()


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{seed}")
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def replace_words(text: str, *positions: int) -> str:
    """Return `text` with the words at the given positions replaced."""
    words = text.split()
    for position in positions:
        words[position] = f"new{position}x{len(positions)}"
    return " ".join(words)


def make_doc(
    doc_id: int | None, text: str | None, lang: str | None = "aa", source="web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_numbered_docs(texts: Iterable[str | None]) -> list[dict]:
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_docs() -> list[dict]:
    """Return docs with nulls in each column, empty and long texts, and duplicate rows and IDs."""
    return [
        make_doc(9001, None),
        make_doc(9002, ""),
        make_doc(9003, " \t\n"),
        make_doc(9004, "12 + 34 = 46 \x00"),
        make_doc(9005, generate_text("long", 60_000)),
        make_doc(9006, generate_text("unlabelled", 70), lang=None, source=None),
        make_doc(None, generate_text("no id", 70)),
        make_doc(None, None, None, None),
        *[make_doc(9007, generate_text("twice", 70))] * 2,
        make_doc(9008, generate_text("one id", 70)),
        make_doc(9008, generate_text("two texts", 70)),
        make_doc(9009, "é" * 300 + " 🚕"),
    ]


def documents(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    records = [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, VECTOR_SCHEMA))


def make_invalid_vectors(dim: int) -> list[tuple]:
    invalid_values = (None, float("nan"), float("inf"), float("-inf"))
    invalid_rows = [
        (9000 + 100 * i, [value] + [1.0] * (dim - 1))
        for i, value in enumerate(invalid_values)
    ]
    return [*invalid_rows, (8900, None), (None, [1.0] * dim)]


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal and output column names, each set to its own name."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *output_columns)),
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(VOCABULARY))


def encode_without_special_tokens(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        if (path := Path(data_dir, f"{table}.parquet")).exists():
            connection.register(table, pq.read_table(path))
    return connection.sql(statement).fetchall()
