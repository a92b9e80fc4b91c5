"""The stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import corpus_pipeline
from ludex.sources.tables import new_scratch_dir, write_table

NOTICE = "All rights reserved by nobody at all"


def test_stages_take_effect_and_keep_the_rest(spark, tokenizer_dir):
    texts = {i: f"{NOTICE}\n" + " ".join(f"w{i}x{k}" for k in range(80)) for i in range(40)}
    texts |= {i: " ".join(f"t{i}x{k}" for k in range(60)) + " vileword vileword" for i in range(40, 60)}
    texts |= {60 + i: texts[i] for i in range(5)} | {70: None, 71: ""}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    tables = new_scratch_dir(spark, "pipeline-test")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    write_table(docs, f"{tables}/documents.parquet")
    write_table(spark.createDataFrame([(i, int(40 <= i < 60)) for i in texts], "doc_id long, toxic int"), f"{tables}/labels.parquet")

    results = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        results[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(results["toxicity"]) == {i for i in texts if not 40 <= i < 60}
    assert all(t is None or NOTICE not in t for t in results["line_dedup"].values())
    assert set(results["near_duplicates"]) == {*range(40), 70}
    assert set(results["source_mixing"]) <= set(results["near_duplicates"])
    assert corpus_pipeline.run(spark, tables).count() > 0
