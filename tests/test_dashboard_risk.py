"""The dashboard's tables and the risk of late returns."""

from __future__ import annotations

import datetime as dt

import pytest
from frame_checks import assert_same, data_dir
from pyspark.sql import functions as F

from lendlake.plans import dashboard, keyed, risk


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dashboard_counts_every_loan_once(spark, folder):
    assert_same(dashboard.dashboard_tables_job(spark, data_dir(folder)), dashboard.DASHBOARD_TABLES_SQL, data_dir(folder))
    days = spark.table(dashboard.DAYS)
    first, last, n = days.agg(F.min("day"), F.max("day"), F.count("day")).first()
    assert n == (last - first).days + 1 and days.select("day").distinct().count() == n


def test_a_card_listed_twice_is_found(spark):
    cards = spark.createDataFrame([(1,), (2,), (2,)], "customer_pk long")
    dashboard.check_once(spark.createDataFrame([(1,), (None,), (1,)], "k long"), cards, "customer_pk")
    for k in (2, 3):
        with pytest.raises(ValueError, match=str(k)):
            dashboard.check_once(spark.createDataFrame([(k,)], "k long"), cards, "customer_pk")


def test_risk_beats_the_overall_share_and_ignores_returns(spark):
    folder = data_dir("sf0.01")
    scored = risk.late_return_risk_job(spark, folder).cache()
    earlier = keyed.enriched_loans(spark, folder).where(F.col("book_checkout_date") < F.lit(dt.date(2023, 1, 1)))
    share = earlier.agg(F.avg(F.col("returned_overdue").cast("double"))).first()[0]
    late = F.col("returned_overdue").cast("double")
    model, plain, missing = scored.agg(
        F.avg((F.col("late_probability") - late) ** 2), F.avg((F.lit(share) - late) ** 2), F.count_if(F.col("late_probability").isNull())
    ).first()
    print(f"mean squared difference {model:.4f}, with the overall share {plain:.4f}")
    assert model < plain and missing == 0
    equal = scored.groupBy("book_name", "book_checkout_date", "maximum_days_to_borrow", "book_customer_fk")
    assert equal.agg(F.count_distinct("late_probability").alias("n")).where("n > 1").isEmpty()


def test_training_prepares_every_loan_once(spark, sf001, tmp_path):
    loans = keyed.enriched_loans(spark, sf001)
    prepared = spark.sparkContext.accumulator(0)

    def count(title):
        prepared.add(1)
        return title

    model = risk.train_risk_model(loans.withColumn("book_name", F.udf(count)("book_name")), str(tmp_path / "model"))
    assert model is not None and prepared.value == loans.count()
    assert [p.name for p in tmp_path.iterdir()] == ["model"]


def test_without_earlier_loans_the_risk_is_unknown(spark, sf001):
    scored = risk.late_return_risk_job(spark, sf001, from_day=dt.date(1000, 1, 1))
    assert scored.where("late_probability IS NOT NULL").isEmpty() and not scored.isEmpty()
