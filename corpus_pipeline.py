"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output and the corpus
directory. All stages except the last preserve the input columns, and empty input produces empty
output. Null text is treated as empty.

Full texts are materialized as Parquet between stages, using small row groups and batches unless the
session configures its own sizes. Stages are lazy, so they leave these settings in place;
:func:`run` restores them.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from beaconlake.llm import exact_dedup, jaccard_join, packing, pii, toxicity
from beaconlake.llm.corpus import (
    get_parquet_buffer_settings,
    read_corpus,
    configure_parquet_buffers,
)
from beaconlake.llm.pii_examples import generate_synthetic_examples
from beaconlake.llm.queries import BYTE_TOKENIZER, END_ID, train_toxicity_model
from beaconlake.llm.tokenizing import tokenizer_file
from beaconlake.session import build_session, temporary_settings
from beaconlake.sources.files import materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity model trained on the corpus's labels.

    Rows are scored on text alone, including duplicates and rows with null IDs. Empty text is kept.
    """
    return toxicity.drop_toxic(
        configure_parquet_buffers(docs), train_toxicity_model(spark, sf_dir)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null IDs sort lowest."""
    return exact_dedup.drop_exact_duplicates(configure_parquet_buffers(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster connected by word 5-gram Jaccard similarity >= 0.8.

    Rows with a null ID or no words are kept. Duplicate rows are reduced to one.
    """
    return jaccard_join.drop_near_duplicates(configure_parquet_buffers(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII from each row's text and update ``n_chars``. Null text stays null."""
    return pii.redact_documents(
        configure_parquet_buffers(docs),
        pii.fit_detector(generate_synthetic_examples(docs)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece: ``doc_id, piece, start, length, token_ids, sequence_id, offset``.

    All rows are packed, including duplicates and null IDs. Empty text yields only the end token.
    """
    pieces = packing.tokenize_and_split(
        configure_parquet_buffers(docs), tokenizer_file(BYTE_TOKENIZER), END_ID
    )
    return packing.assign_sequences(pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    with temporary_settings(spark, get_parquet_buffer_settings(spark)):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        packing.assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
