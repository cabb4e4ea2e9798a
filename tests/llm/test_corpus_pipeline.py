"""The stages of the corpus pipeline one after another, on made-up documents."""

from __future__ import annotations

import corpus_pipeline
from odd_documents import odd_documents, prose


def test_stages_keep_clean_documents(spark, tmp_path):
    schema = odd_documents(spark).schema
    junk = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(i, 40).split()), *[None] * 5) for i in range(200)]
    good = [(2000 + i, prose(3000 + i, 50), *[None] * 5) for i in range(200)]
    docs = odd_documents(spark).union(spark.createDataFrame(junk + good, schema))
    labels = spark.createDataFrame([(r[0], 0) for r in junk[:150]] + [(r[0], 1) for r in good[:150]], "doc_id long, quality int")
    for name, table in {"documents": docs, "labels": labels, "benchmark": spark.createDataFrame([(1, prose(9000, 20))], "item_id long, text string")}.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.select("doc_id").collect()}
    assert {r[0] for r in good} <= ids and not ids & {r[0] for r in junk}
    assert {0, 2, 3} <= ids and not ids & {12, 13}
