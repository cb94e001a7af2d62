"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import assert_rows_equal, collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ka lo mi ren tas vu pel dor ni sha é ung th or".split()


def generate_text(
    seed: int, num_words: int = 120, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate sentences of synthetic words from a random seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["."] + [","] + [""] * 12) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "two words",
    "Two  WORDS\n",
    "İSTANBUL ΟΔΟΣ straße é J̌ 😀 中文。 \x00 \x1c\x1f",
    "no\xa0 break  here  or\x85 there　 .",
    "it's we'll I'M <|endoftext|> <|startoftext|>. x,y.z 1,000.5 ...",
    "same line\nsame line\n\n \nsame line \r\nsame line",
    "la la la la la la " * 20,
    "x" * 30_000,
    " " * 5_000 + "end",
    generate_text(0, 70_000),
]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` rows; ``lang`` is null."""
    full_rows = (
        (
            doc_id,
            text,
            None,
            source[0] if source else None,
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    )
    return make_df(spark, full_rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the enumerated ``EDGE_CASE_TEXTS``, plus a duplicate row and a row with a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, generate_text(1)),
    ]


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns for ``names``, plus two whose names tend to break queries."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "count", "a.b")})


def read(corpus: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    arrow_table = pq.read_table(f"{corpus}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_equals_sql(
    result: DataFrame, statement: str, corpus: str, table: str
) -> None:
    """Assert that ``result`` has the same columns and rows as a DuckDB query over one table."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{corpus}/{table}.parquet"))
        expected = pa.table(connection.sql(statement).arrow())
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_sorted_rows(expected))
