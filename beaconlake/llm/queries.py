"""Reports that each run one operator over a full corpus table in ``data_dir``.

Large outputs are reported as digests, so that runs can be compared and audited cheaply.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    isnotnull,
    length,
    regexp_replace,
    sha1,
    sha2,
    size,
    transform,
    trim,
    when,
)

from beaconlake.llm import bpe, packing, pii, token_store, toxicity, warc
from beaconlake.llm.corpus import select_id_and_text, read_corpus, table_path
from beaconlake.llm.exact_dedup import find_duplicates
from beaconlake.llm.jaccard_join import find_similar_documents
from beaconlake.llm.pii_candidates import KINDS
from beaconlake.llm.pii_examples import generate_synthetic_examples
from beaconlake.llm.substring_dedup import remove_repeated_passages
from beaconlake.llm.tokenizing import token_count, tokenizer_file
from beaconlake.operators.sizing import repartition_if_small
from beaconlake.sources.files import new_scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans``, plus counts and a digest of the ``certain`` ones."""
    documents = _read_texts(spark, data_dir)
    detections = pii.detect_pii(
        documents, pii.fit_detector(generate_synthetic_examples(documents))
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(count_certain_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back and summarize each one."""
    store_dir = new_scratch_dir(spark, "tokens")
    documents = read_corpus(spark, data_dir)
    token_store.write_token_store(
        documents, store_dir, tokenizer_file(BYTE_TOKENIZER), END_ID
    )
    return token_store.read_token_store(spark, store_dir).select(
        "doc_id",
        "start",
        token_count("token_ids").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_similar_documents(
        read_corpus(spark, data_dir), shingle_words=3, similarity=0.9
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence and offset."""
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    pieces = packing.tokenize_and_split(
        _read_texts(spark, data_dir), tokenizer_path, END_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.assign_sequences(checksummed)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document using the vocabulary with end-of-word markers."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    ).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 50-word passages and return each document's word counts and text digest."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir))
    normalized_text = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag whether its label was held out from training."""
    scored = toxicity.with_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the corpus labels, holding out 20% for evaluation."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_corpus(spark, data_dir), labels)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and summarize each record read back."""
    archive_dir = new_scratch_dir(spark, "archives")
    archives = warc.write_archives(
        read_corpus(spark, data_dir, "pages"), f"{archive_dir}/whole"
    )
    report = warc.normalize_archives(archives, f"{archive_dir}/seekable")
    if failure := report.filter(isnotnull("error")).first():
        raise OSError(f"{failure.source} is damaged: {failure.error}")

    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = col("http_headers")["content-length"].cast("long")
    declared_digest = warc.digest_as_hex(headers["warc-payload-digest"])
    return warc.read_records(warc.read_index(spark, f"{archive_dir}/seekable")).select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id, size and text digest of each document's exact-duplicate group."""
    groups = find_duplicates(spark, table_path(data_dir, "documents"))
    return groups.drop("locator").withColumnRenamed("digest", "text_sha256")


def equivalent_sql(report_name: str) -> str:
    """Return the DuckDB query equivalent to the function named ``report_name``."""
    return (resources.files(__package__) / "sql" / f"{report_name}.sql").read_text(
        "utf-8"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(select_id_and_text(read_corpus(spark, data_dir)))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
