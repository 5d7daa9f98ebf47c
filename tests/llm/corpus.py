"""Small test corpora and helpers. All texts, labels and URLs are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from journeylens.sources.frames import create_small_df

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\x0b\x0c\r\n \n",
    "one",
    "One  two\tTHREE\n",
    "one two three",
    "no\u00a0break\u2028space\u0085 and\x1cseparator\u3000 \u00a0 x",
    "ÉCOLE école İstanbul ß 漢字 🙂🙂 e\u0301",
    "it's 'quoted' they'll<|endoftext|> a <|endoftext|>\n\nb \n c\r\n",
    "zero\x00byte zero\x00 zero",
    "x" * 70_000 + " " + "x" * 69_999 + "y",
    "a b c d e f g h " * 3 + "#*$%&|<> tail",
    "same line\nsame line\n\n\n Same Line \nsame line",
]

_SYLLABLES = ["ba", "ke", "mi", "no", "ru", "sa", "te", "vo", "lé", "dü", "pha", "stri"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one row per text and sequential ``doc_id`` values starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def write_corpus(output_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Compare all pairs and return each node's degree and the smallest node ID in its connected component."""
    component_ids, degrees = list(range(n_nodes)), Counter()
    for src, dst in combinations(range(n_nodes), 2):
        if has_edge(src, dst):
            degrees.update((src, dst))
            min_id, max_id = sorted((component_ids[src], component_ids[dst]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [(degrees[node], component_ids[node]) for node in range(n_nodes)]
