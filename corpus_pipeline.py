"""Prepare a text corpus for training, from raw documents to packed sequences.

``STAGES`` lists the stages in order. Each takes a session, the documents its
predecessor kept, and the folder of the tables; all but the last return the
columns of ``documents``. ``run`` applies them, writing what each returns as
Parquet below the shared checkpoint folder and reading it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrail.llm.line_dedup import drop_shared_lines
from autotrail.llm.near_duplicates import drop_near_duplicates
from autotrail.llm.packing import pack_documents
from autotrail.llm.personal_data import mask_personal_data
from autotrail.llm.quality import QualitySettings, score_quality, train_quality_model
from autotrail.llm.queries import word_tokenizer
from autotrail.llm.tables import staged
from autotrail.session import read_table


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` brought up to date with ``text``."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(*columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` finds poor."""
    model = train_quality_model(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= QualitySettings().least_score).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines found in 10 or more documents out of all of them."""
    return _recounted(drop_shared_lines(docs), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its word shingles."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return _recounted(mask_personal_data(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("shared_lines", drop_common_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
