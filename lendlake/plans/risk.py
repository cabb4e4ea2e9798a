"""How likely a loan is to come back late, estimated when it is checked out."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import strip_whitespace
from lendlake.plans import keyed
from lendlake.sources import files
from lendlake.sources.tables import job_dir

KNOWN_AT_CHECKOUT = ["title", "period", "card", "month", "weekday"]


def _known(enriched: DataFrame) -> DataFrame:
    """``enriched`` with what is known of each loan at its checkout, as text in columns of their own; null where unknown."""
    return enriched.withColumns(
        {
            "title": strip_whitespace("book_name"),
            "period": F.lower(strip_whitespace("maximum_days_to_borrow")),
            "card": F.col("book_customer_fk").cast("string"),
            "month": F.month("book_checkout_date").cast("string"),
            "weekday": F.weekday("book_checkout_date").cast("string"),
        }
    )


def train_risk_model(earlier: DataFrame, folder: str) -> PipelineModel | None:
    """Logistic regression on past enriched loans, saved to the new folder ``folder``; None if there are no loans.

    Titles, periods and cards are hashed into a fixed number of features, so
    the model's size does not grow with the library.  The hashed loans are
    kept beside ``folder`` while the model is fitted, which reads them more
    than once, so that every loan is typed and hashed only once.
    """
    spark = earlier.sparkSession
    examples = _known(earlier).select(*KNOWN_AT_CHECKOUT, F.col("returned_overdue").cast("double").alias("label"))
    hashed = FeatureHasher(inputCols=KNOWN_AT_CHECKOUT, outputCol="features", numFeatures=1 << 16)
    prepared = f"{folder}-examples-{uuid.uuid4().hex}"
    hashed.transform(examples).select("features", "label").write.parquet(prepared)
    try:
        saved = spark.read.parquet(prepared)
        if saved.isEmpty():
            return None
        regression = LogisticRegression(regParam=0.01, standardization=False, maxIter=50).fit(saved)
    finally:
        files.remove(spark, prepared)
    model = PipelineModel(stages=[hashed, regression])
    model.write().save(folder)
    return model


def late_return_risk(loans: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Enriched ``loans`` with ``late_probability``, from what was known at checkout; null without a model.

    Unseen and missing titles, cards and periods say nothing either way.
    """
    columns = ["book_pk", "book_name", "book_checkout_date", "maximum_days_to_borrow", "book_customer_fk", "returned_overdue"]
    if model is None:
        return loans.select(*columns, F.lit(None).cast("double").alias("late_probability"))
    probability = vector_to_array("probability")
    late = F.when(F.size(probability) > 1, F.get(probability, F.lit(1))).otherwise(F.lit(0.0))
    return model.transform(_known(loans)).select(*columns, late.alias("late_probability"))


def late_return_risk_job(spark: SparkSession, data_dir: str, from_day: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Risk of every loan checked out on or after ``from_day``, learned from the loans before it and the saved model."""
    loans = keyed.enriched_loans(spark, data_dir)
    folder = posixpath.join(job_dir(spark, "late_return_risk", data_dir), "model")
    trained = train_risk_model(loans.where(F.col("book_checkout_date") < F.lit(from_day)), folder)
    return late_return_risk(loans.where(F.col("book_checkout_date") >= F.lit(from_day)), trained and PipelineModel.load(folder))
