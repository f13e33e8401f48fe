"""All pipeline stages on a small corpus made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)

    def text(n: int = 60) -> list[str]:
        return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]

    # The insult is an invented word, the address is made up.
    rows = [(i, " ".join(w if i % 2 or k % 9 else "grumblefink" for k, w in enumerate(text()))) for i in range(200)]
    item = " ".join(text(30))
    clean = {i: t for i, t in rows if i % 2}
    rows += [(300, clean[1]), (301, f"so {item} end"), (302, "mail someone@mail.example.com " + " ".join(text())), (303, None), (304, "")]
    root = str(tmp_path)
    spark.createDataFrame([(i, t, "en", None, 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, root), name)
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.collect()})
    everything = {i for i, _ in rows}
    toxic = set(range(0, 200, 2))
    assert kept == [everything - toxic, everything - toxic - {300}] + [everything - toxic - {300, 301}] * 2
    assert docs.where("doc_id = 302").first()["text"].startswith("mail [EMAIL] ")
    packed = corpus_pipeline.run(spark, root)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == kept[-1]
