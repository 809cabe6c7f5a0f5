"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from beaconlake.llm.tokenizing import tokenizer_file

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\nthree",
    "nul\x00byte and no break space\x85next\x1cline",
    "İSTANBUL ΟΔΟΣ Straße é Å 한글 中文 😀👍🏽 \U0001e4d0",
    "it's  <|endoftext|>we'll\n\n<|endoftext|> <|startoftext|>x <|ENDOFTEXT|> I'M 3.14",
    "a.\n\nb ,c!? d\n e \nf\r\ng  \n  h   i\n j ",
    "aaaaaaaaaaaaaaaaaaaaaaa ababababab ......... " + "z" * 300,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    hex_words = (f"{rng.randrange(vocabulary):x}" for _ in range(n_words))
    return " ".join(hex_words).translate(str.maketrans("0123456789", "hilmnorstu"))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def make_documents_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], DOCUMENT_SCHEMA
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(make_documents_table(list(rows))).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.withColumns({name: lit("other") for name in (*names, "odd.name")})


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def get_reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def run_sql(data_dir: Path, table: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table().to_pylist()
