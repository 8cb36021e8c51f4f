"""The stages of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _row int"


def test_stages(spark, scratch_dir):
    # Made-up documents; the address belongs to no one.
    good = [prose(i, 80) + "." for i in range(30)]
    junk = [prose(i, 80).upper().replace(" ", "!! ") for i in range(30, 60)]
    passage = prose(99, 40)
    texts = [*good, *junk, good[0] + " end", good[1], prose(70, 60) + " " + passage + ".", "Write to joe@home.org, " + prose(71, 60) + ".", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), 5) for i, t in enumerate(texts)] + [(2, good[2], "en", "web", len(good[2]), 5)], COLUMNS)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 30), 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    def ids(frame):
        assert frame.columns == docs.columns
        return sorted(r.doc_id for r in frame.collect())

    kept = ids(corpus_pipeline.keep_good(spark, docs, scratch_dir))
    assert set(kept) - {64, 65} == {*range(30), 60, 61, 62, 63} and kept.count(2) == 2
    assert ids(corpus_pipeline.keep_distinct(spark, docs, scratch_dir)) == [i for i in range(66) if i not in (60, 61)]
    assert ids(corpus_pipeline.keep_uncontaminated(spark, docs, scratch_dir)) == sorted([*range(62), 63, 64, 65, 2])
    clean = corpus_pipeline.redact_personal_data(spark, docs, scratch_dir)
    assert len(ids(clean)) == 67
    changed = {r.doc_id: (r.text, r.n_chars) for r in clean.join(docs.select("doc_id", "text"), ["doc_id", "text"], "left_anti").where("text is not null").collect()}
    text = texts[63].replace("joe@home.org", "<email>")
    assert changed == {63: (text, len(text))}

    tokens = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in tokens.collect()} - {64, 65} == {*range(30), 63}
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs.limit(0), scratch_dir).collect()
