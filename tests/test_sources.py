"""Readers, writers and the dense pivot on small inputs built here."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from shelfwise.operators import aggregates
from shelfwise.sources import artifacts
from shelfwise.sources.tables import read_review_json


def test_review_json_is_read_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    # Made-up review records in the public dump layout, one field missing and one extra.
    records = [
        {"asin": "B000000001", "overall": 5.0, "reviewerID": "A1", "reviewText": "Loved it",
         "unixReviewTime": 1600000000, "style": {"Format:": "Paperback"}},
        {"asin": "B000000002", "overall": 2, "reviewerID": "A2", "unixReviewTime": 1600000100},
    ]
    with open(os.path.join(folder, "part.json"), "w") as handle:
        handle.write("\n".join(json.dumps(r) for r in records))
    df = read_review_json(spark, folder)
    assert df.columns == ["asin", "reviewer_id", "overall", "review_text", "summary", "review_time",
                          "verified", "helpful_votes", "rest", "broken"]
    rows = {r["asin"]: r for r in df.collect()}
    assert rows["B000000001"]["review_text"] == "Loved it"
    assert rows["B000000002"]["review_text"] is None and rows["B000000002"]["overall"] == 2.0


def test_dense_matrix_is_zero_filled_float(spark):
    cells = spark.createDataFrame([("b1", "u1", 5.0), ("b1", "u2", 3.0), ("b2", "u2", 4.0), ("b3", "u9", 1.0)],
                                  "asin string, reviewer_id string, rating double")
    dense = aggregates.dense_rating_matrix(cells, ["u1", "u2"])
    assert dense.columns == ["asin", "u1", "u2"]
    assert dict(dense.dtypes)["u1"] == "float"
    rows = {r["asin"]: (r["u1"], r["u2"]) for r in dense.collect()}
    assert rows == {"b1": (5.0, 3.0), "b2": (0.0, 4.0), "b3": (0.0, 0.0)}


def test_interactions_round_trip_keeps_nulls_and_refuses_overwrite(spark):
    rows = [("B1", 5.0, "A1", 0, 0), ("B2", None, "A1", 0, 1), ("B1", 5.0, "A1", 0, 0)]
    df = spark.createDataFrame(rows, "asin string, overall double, reviewer_id string, "
                                     "reviewer_idx int, asin_idx int")
    path = tempfile.mkdtemp(prefix="csv-") + "/interactions"
    artifacts.export_interactions(df, path)
    back = artifacts.import_interactions(spark, path)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        artifacts.export_interactions(df, path)
