"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "document row digest node kept keep_id class_id line variant spans count cell chance probability sampled"
    " n_tokens token_ids score label raw rank shard a.b"
).split()


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, padding short rows with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that collide with internal column names."""
    docs = spark.createDataFrame(table("documents", rows)).repartition(3)
    return docs.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def write_corpus(folder: Path, **tables) -> str:
    """Write the corpus tables to a folder as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a corpus folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(statement))


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    edited = list(words)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = random_words(rng, 1)[0]
    return edited


def split(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def connected_component_labels(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(n_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and long texts, duplicate rows and ids, and rare characters."""
    rng = random.Random(1)
    passage = random_words(rng, 60)
    long_passage = random_words(rng, 30_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "12 34 !?",
        " ".join(passage),
        "  ".join(passage),
        "\n".join(passage) + "\n",
        " ".join(replace_random_words(rng, passage, 1)),
        " ".join(random_words(rng, 20) + passage[10:40] + random_words(rng, 20)),
        "naïve\xa0café 你好 🙂 it's\x00\x1c <|endoftext|>\r\n\r\nİSTANBUL",
        " ".join(long_passage),
        " ".join(replace_random_words(rng, long_passage, 20)),
        "x" * 50_000,
        "again " * 500,
    ]
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[0],
        rows[5],
        rows[9],
        (9, " ".join(passage[:25] + random_words(rng, 5)), "de"),
        (None, texts[5], None, None, None),
        (None, " ".join(random_words(rng, 20)), "de"),
        (None, None),
        (-(2**63), "again " * 20, "fr"),
        (2**63 - 1, "one"),
    ]


def edge_case_embeddings() -> list[tuple]:
    """Return rows covering ties, duplicates, and vectors that are null, empty, short or contain null, NaN or inf."""
    rng = random.Random(2)
    rows = [
        (vec_id, [rng.choice((-0.5, 0.0, 0.2501)) for _ in range(4)])
        for vec_id in range(0, 350, 5)
    ]
    malformed = [
        None,
        [],
        [0.5],
        [0.0] * 4,
        [1.0, None],
        [float("nan")],
        [1.0, float("-inf")],
        [0.1] * 6,
    ]
    return [
        *rows,
        rows[3],
        (None, [1.0] * 4),
        *((400 + 100 * index, vector) for index, vector in enumerate(malformed)),
    ]
