"""The corpus pipeline from end to end on a small table."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def prose(seed: int, n: int) -> str:
    """Invented words, made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["tor", "mel", "an", "ish", "re", "dov", "ku", "li"], k=rng.randint(1, 4))) for _ in range(n))


def test_every_filter_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    item = prose(500, 30)
    texts = {i: prose(i, 60 + i % 40) for i in range(40)}
    near = texts[7].split()
    near[30] = "changed"
    texts |= {100: "too short", 101: "the same eight words again and again " * 12, 102: None}
    texts |= {200: texts[3], 201: " ".join(near), 300: f"{prose(300, 40)} {item} {prose(301, 40)}"}
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents = spark.createDataFrame([(i, text, "en", f"s{i % 3}") for i, text in texts.items()], "doc_id long, text string, lang string, source string")
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, documents, str(tmp_path)).cache()
        dropped[name] = {r.doc_id for r in documents.join(kept, "doc_id", "left_anti").collect()}
        assert kept.columns == documents.columns
        documents = kept
    assert dropped == {"quality rules": {100, 101, 102}, "near-duplicates": {200, 201}, "benchmark decontamination": {300}}


def test_pipeline_keeps_columns_and_fills_shards(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = corpus_pipeline.run(spark, tables).collect()
    names = spark.read.parquet(os.path.join(tables, "documents.parquet")).columns
    assert list(rows[0].asDict()) == [*names, "shard", "slot"]
    assert {(r.shard, r.slot) for r in rows} == {(i % 16, i // 16) for i in range(len(rows))}
