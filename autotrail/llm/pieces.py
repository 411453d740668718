"""Encode text columns to SentencePiece ids, and decode them, with ``PieceModel``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from autotrail.llm.piece_model import PieceModel
from autotrail.session import ship_package

_DOCS_PER_STEP = 500


def _encode(model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _DOCS_PER_STEP):
                batch = whole.slice(at, _DOCS_PER_STEP)
                encoded = model.value.encode(batch["text"].to_pylist())
                ends = np.cumsum([0] + [len(e) // 4 for e in encoded], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return run


def _decode(model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _DOCS_PER_STEP):
                batch = whole.slice(at, _DOCS_PER_STEP)
                lists = batch["ids"]
                ids, ends = lists.flatten().to_numpy(zero_copy_only=False).tolist(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
                texts = [model.value.decode(ids[start:end]) if there else None
                         for start, end, there in zip([0, *ends], ends, lists.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 names=[*batch.schema.names, "decoded"])

    return run


def encode_pieces(docs: DataFrame, model: Broadcast) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of the whole ``text``; null and empty texts have none.

    A column already named ``ids`` is replaced, the others are kept.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("ids")
    return docs.mapInArrow(_encode(model), T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_pieces(docs: DataFrame, model: Broadcast) -> DataFrame:
    """``docs`` with ``decoded``, the text of ``ids``; null for null. Replaces a column of that name."""
    ship_package(docs.sparkSession)
    docs = docs.drop("decoded")
    return docs.mapInArrow(_decode(model), T.StructType([*docs.schema.fields, T.StructField("decoded", T.StringType())]))


def piece_model(docs: DataFrame, path: str) -> Broadcast:
    """The model file at ``path``, read on the driver and shared with all tasks."""
    return docs.sparkSession.sparkContext.broadcast(PieceModel.load(path))
