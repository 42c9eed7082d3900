"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
import zlib
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "one",
    "two  Words\n",
    "nul\0inside a word, and Émile émile",
    "no\u00a0break\u2003spaces \u3000 here\x85too",
    "住みやすい部屋でした。また泊まりたい 🙂🙂",
    "x" * 5000,
    "again and " * 400,
]

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words mixed with a few frequent stop words."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "a"]
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return the text after `n_edits` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**9)}"
        n_removed, inserted_words = rng.choice(
            [(1, [new_word]), (0, [new_word]), (1, [])]
        )
        words[pos : pos + n_removed] = inserted_words
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def make_arrow_table(rows, table_name: str = "documents") -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def make_df(spark, rows, table_name: str = "documents", partitions: int = 2):
    return spark.createDataFrame(make_arrow_table(rows, table_name)).repartition(
        partitions
    )


def write_corpus(data_dir: Path, **tables) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(table_name, []), table_name),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_statement(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
            )
        return connection.sql(
            (files("stayflow.llm") / "sql" / f"{query_name}.sql").read_text()
        ).to_arrow_table()
