"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns
documents again, with the same columns; the last returns a place in a training
sequence for every document.  ``run`` saves each stage as Parquet in the
session's shared work folder and goes on from there, so a failure costs one
stage and nothing is computed twice.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.decontamination import remove_passages
from lendlake.llm.document_packing import pack_documents
from lendlake.llm.line_quality import keep_good_documents
from lendlake.llm.personal_data import redact_personal_data
from lendlake.llm.simhash import remove_near_duplicates
from lendlake.sources.tables import read_export, work_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is such a column, set to the length of the text."""
    if "n_chars" not in docs.columns:
        return docs
    counted = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", counted)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the line model, trained on the quality labels, scores below 0.3."""
    return keep_good_documents(docs, read_export(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: four-word shingles, at most four differing bits."""
    return remove_near_duplicates(docs, shingle=4, distance=4)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of ten or more benchmark words; drops documents that are mostly benchmark text."""
    return _recounted(remove_passages(docs, read_export(spark, sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces e-mail addresses, IP addresses, card and phone numbers by their kind."""
    return _recounted(redact_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences that mix sources."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``, after all stages."""
    docs = read_export(spark, sf_dir, "documents")
    folder = posixpath.join(work_dir(spark), "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
