"""The corpus pipeline over small tables; all texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch_root):
    item = " ".join(f"bench{i}" for i in range(30))
    line = "A licence line that stands in every one of these documents."
    texts = {i: " ".join(f"t{i}w{j}" for j in range(40)) + (" nastyword" if i % 4 == 0 else "") for i in range(60)}
    texts |= {100 + i: f"{texts[i]}\n{line}" for i in (1, 2, 3, 5, 6, 7)} | {200: item, 201: None, 202: ""}
    spark.createDataFrame([(k, v, "en", "s", 1) for k, v in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{scratch_root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_root}/benchmark.parquet")
    kept = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, scratch_root).collect()}
    assert set(kept) == {i for i in range(60) if i % 4} | {107, 201}
    assert kept[201] == []
