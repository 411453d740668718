"""Document quality: train the byte network on labelled documents, score all of them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autotrail.llm.byte_network import ByteNetwork
from autotrail.session import ship_package


@dataclass(frozen=True)
class QualitySettings:
    """``rows_per_label`` and ``longest_text`` (bytes) bound the training sample, which is fitted on the driver."""

    rows_per_label: int = 1000
    longest_text: int = 30_000
    epochs: int = 6
    least_score: float = 0.3


_DOCS_PER_STEP = 500


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> ByteNetwork | None:
    """Fit on documents with ``labels.quality`` 0 or 1 that aren't held out; None if either label has no text.

    Takes the same documents each time: those with the smallest hashes of their ids.
    """
    chosen = None
    for label in (0, 1):
        rows = (labels.where((F.col("quality") == label) & ~is_held_out(F.col("doc_id")))
                .select("doc_id", "quality").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.rows_per_label))
        chosen = rows if chosen is None else chosen.unionByName(rows)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .where(F.octet_length("text") <= settings.longest_text)
              .orderBy("doc_id", "text").limit(2 * settings.rows_per_label).select("text", "quality").collect())
    quality = np.array([row.quality for row in sample], np.float32)
    if len(set(quality.tolist())) < 2:
        return None
    return ByteNetwork.start().fit([row.text for row in sample], quality, epochs=settings.epochs)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _DOCS_PER_STEP):
                batch = whole.slice(at, _DOCS_PER_STEP)
                scores = model.value.score(batch["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                                 names=[*batch.schema.names, "score"])

    return run


def score_quality(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good (label 1).

    A null text scores like an empty one; without a model every score is 0.5. A
    column already named ``score`` is replaced, the others are kept.
    """
    spark = docs.sparkSession
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    ship_package(spark)
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(_score(spark.sparkContext.broadcast(model)), schema)
