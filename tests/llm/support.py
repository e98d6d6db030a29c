"""Helpers for small test corpora and edge-case rows that every operator must handle. All text is synthetic."""

import random
import re
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deskmart.specifications import load_specification

DOCUMENTS_SCHEMA = pyarrow.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that the operators use for intermediate or output columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    document node label size digest file row batch kept measures n_words draw epoch block turn tokens kind names
    text_id score ids nearest host license n_entities _salt _span odd.name
""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(num_words: int, seed: int) -> str:
    """Generate pseudo-English text that passes the quality rules. Different seeds produce dissimilar texts."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(4, 9)))
        for _ in range(num_words)
    )
    return " ".join(
        "the" if index % 6 == 3 else word for index, word in enumerate(random_words)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        document(1001, None),
        document(1002, ""),
        document(1003, " \t\r\n\x0b\x0c"),
        document(1004, generate_text(40_000, 1001)),
        document(1005, "x" * 300_000),
        document(1006, "Größe ÉTÉ \x00 \x85   😀 日本語 ▁"),
        *[document(1007, generate_text(60, 1002), lang=None, source=None)] * 2,
        document(1008, generate_text(60, 1003)),
        document(1008, generate_text(60, 1004)),
        document(None, generate_text(60, 1004)),
        document(None, generate_text(60, 1005)),
        document(None, None, None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def append_documents(data_dir: Path, rows: Sequence[dict]) -> str:
    """Append `rows` as one Parquet file to the `documents` table in `data_dir`."""
    table_dir = data_dir / "documents.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pyarrow.parquet.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_query(query_name: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.register(
            "documents", pyarrow.parquet.read_table(f"{data_dir}/documents.parquet")
        )
        return conn.sql(load_specification(query_name)).to_arrow_table().to_pylist()
