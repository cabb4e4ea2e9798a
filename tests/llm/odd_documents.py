"""Small documents made up for the tests: nulls, empty and very long texts, copies and repeated rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone amber quiet lantern harbor violet thunder meadow copper winter garden signal velvet orbit maple".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, cell int"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(30)) for _ in range(n))


def rows() -> list[tuple]:
    texts = [prose(i, 60) for i in range(12)]
    texts += [texts[0], texts[0], texts[1].upper(), texts[2] + " once", None, None, "", " \n\t ", "word", "é ü 漢字", "\n\n\n", prose(99, 30_000), "x" * 50_000]
    out = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), 0.5, 1) for i, t in enumerate(texts)]
    return out + [out[3], out[3], (None, "no id here", None, None, None, None, None)]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Documents with extra columns whose names operators might use themselves."""
    return spark.createDataFrame(rows(), SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
