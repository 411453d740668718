"""Jobs on the corpus tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrail.llm import personal_data, secrets
from autotrail.llm.alignment import align_tokenizers
from autotrail.llm.line_dedup import LineDedupSettings, drop_shared_lines
from autotrail.llm.near_duplicates import NearDuplicateSettings, near_duplicate_groups
from autotrail.llm.nearest import nearest_neighbours
from autotrail.llm.packing import pack_documents
from autotrail.llm.pieces import decode_pieces, encode_pieces, piece_model
from autotrail.llm.quality import QualitySettings, is_held_out, score_quality, train_quality_model
from autotrail.llm.spans import span_list
from autotrail.llm.top_products import top_products
from autotrail.llm.web_archive import index_captures, read_pages, write_archive
from autotrail.session import read_table, work_folder


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model trained on the labelled ones that aren't held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return (score_quality(documents, model)
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= QualitySettings().least_score).cast("int").alias("predicted")))


def _span_columns(certain: list[str]) -> list[Column]:
    """Counts and a digest of the certain kinds, and the text form of all ``spans``."""
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in certain]
    digest = F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(certain))), 256)
    return [*counts, digest.alias("base_sha256"), span_list(F.col("spans")).alias("spans")]


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers and other personal data in every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (personal_data.find_personal_data(documents, keep_text=False)
            .select("doc_id", *_span_columns(personal_data.CERTAIN)))


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passwords, access keys and other secrets in every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return secrets.find_secrets(documents).select("doc_id", *_span_columns(secrets.CERTAIN))


def lines_without_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take lines found in 10 or more documents out of every document; digest what stays."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (drop_shared_lines(documents, LineDedupSettings(min_docs=10))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")))


def word_tokenizer() -> str:
    """Definition of the packing tokenizer, from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with a checksum of each piece's ids."""
    return (pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = piece_model(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return (decode_pieces(encode_pieces(documents, model), model)
            .select("doc_id", "ids", F.size("ids").alias("n_ids"),
                    (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip")))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align a byte-level and a SentencePiece tokenizer over all documents; digest the groups of tokens."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    groups = F.col("groups")
    return align_tokenizers(read_table(spark, data_dir, "documents"), (folder / "byte_bpe_50k.json").read_text(),
                            (folder / "piece_bpe_32k.model").read_bytes(),
                            {"groups_sha256": F.when(groups == "", "").otherwise(F.sha2(groups, 256))})


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 85 % of their word shingles; one of each group is kept."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, NearDuplicateSettings(percent=85))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest integer inner product, for every twentieth one."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings nearest by cosine, for every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to WARC files, index them, and read every page's record back."""
    pages = read_table(spark, data_dir, "pages")
    folder = work_folder(spark, "archive")
    index = index_captures(write_archive(pages, f"{folder}/warc"), f"{folder}/index")
    return read_pages(pages, index, payloads=False).drop("payload")
