"""Our DataFrame operators against the MLlib components they stand in for."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import StringIndexer

from shelfwise.operators import indexing


def test_id_index_matches_string_indexer(spark):
    rng = np.random.default_rng(2)
    keys = [f"k{int(x)}" for x in rng.integers(0, 40, 500)] + ["10", "9", "10", "9"]
    df = spark.createDataFrame([(k,) for k in keys], "asin string")
    ours = {r["asin"]: r["asin_idx"] for r in indexing.fit_id_index(df, "asin", "asin_idx").collect()}
    model = StringIndexer(inputCol="asin", outputCol="idx", stringOrderType="frequencyDesc").fit(df)
    theirs = {label: i for i, label in enumerate(model.labels)}
    assert ours == theirs
