"""Factor and text models on planted signal, persistence and versioning."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from shelfwise.sources import artifacts

# Made-up review vocabulary for the test: one disjoint word list per star.
STAR_WORDS = {
    1: ["awful", "dreadful", "terrible", "worst", "unreadable"],
    2: ["weak", "dull", "tedious", "flat", "disappointing"],
    3: ["okay", "average", "fine", "middling", "decent"],
    4: ["good", "enjoyable", "solid", "pleasant", "likeable"],
    5: ["brilliant", "superb", "stunning", "masterful", "unforgettable"],
}
FILLER = ["the", "book", "story", "author", "chapter", "plot", "read", "it", "was"]


def _planted_ratings(spark):
    rng = np.random.default_rng(11)
    rows, rid = [], 0
    for u in range(60):
        for i in range(40):
            if rng.random() < 0.5:
                rid += 1
                rows.append((rid, f"u{u}", f"b{i}", 5.0 if (u % 2) == (i % 2) else 1.0))
    return spark.createDataFrame(rows, "review_id long, reviewer_id string, asin string, overall double")


def _planted_text(spark, n=600):
    rng = np.random.default_rng(4)
    rows = []
    for rid in range(n):
        star = int(rng.integers(1, 6))
        words = list(rng.choice(STAR_WORDS[star], 3)) + list(rng.choice(FILLER, 5))
        rng.shuffle(words)
        rows.append((rid, " ".join(words), float(star)))
    # odd rows: null, empty, non-ASCII and a very long text
    rows += [(n, None, 3.0), (n + 1, "", 2.0), (n + 2, "très bien 📚 superb", 5.0),
             (n + 3, " ".join(["brilliant"] * 3000), 5.0)]
    return spark.createDataFrame(rows, "review_id long, review_text string, overall double")


def test_versions_are_served_only_when_complete(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    a1 = artifacts.new_attempt(root, "2022-04-01")
    spark.range(3).write.parquet(f"{a1}/training_data")
    artifacts.mark_complete(spark, root, "2022-04-01", a1)
    a2 = artifacts.new_attempt(root, "2022-04-02")
    spark.range(3).write.parquet(f"{a2}/training_data")  # stopped before its marker
    latest = artifacts.latest_complete(spark, root)
    assert latest["version"] == "2022-04-01" and latest["attempt"] == a1
    assert artifacts.completed_attempt(spark, root, "2022-04-01") == a1
    assert artifacts.completed_attempt(spark, root, "2022-04-02") is None
    # A later attempt at a complete version changes nothing.
    artifacts.mark_complete(spark, root, "2022-04-01", artifacts.new_attempt(root, "2022-04-01"))
    assert artifacts.completed_attempt(spark, root, "2022-04-01") == a1


def test_a_stop_while_marking_does_not_block_the_version(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    stopped = artifacts.new_attempt(root, "v9")
    os.makedirs(f"{stopped}/_COMPLETE")
    assert artifacts.completed_attempt(spark, root, "v9") is None
    again = artifacts.new_attempt(root, "v9")
    artifacts.mark_complete(spark, root, "v9", again, "2022-04-09")
    assert artifacts.completed_attempt(spark, root, "v9") == again
    newer = artifacts.new_attempt(root, "v10")
    artifacts.mark_complete(spark, root, "v10", newer, "2022-04-10")
    assert artifacts.latest_complete(spark, root)["version"] == "v10"


def test_interaction_file_keeps_keys_exactly(spark):
    keys = [" lead", "trail ", "", "a,b", 'say "so"', "two\nlines", "back\\slash", "50%0A", "\t", "é"]
    rows = [(k, 4.0, k[::-1], i, i + 1) for i, k in enumerate(keys)] + [(None, None, "x", 1, 2)]
    df = spark.createDataFrame(rows, artifacts.INTERACTION_SCHEMA)
    path = tempfile.mkdtemp(prefix="interactions-") + "/file"
    artifacts.export_interactions(df, path)
    back = artifacts.import_interactions(spark, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
