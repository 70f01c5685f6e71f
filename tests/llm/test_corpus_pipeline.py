"""Every stage of the corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline
from shoplake.session import work_dir


def test_pipeline_keeps_one_of_each_clean_text(spark):
    rnd = random.Random(6)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts, labels = {}, []
    for i in range(600):
        text = rnd.choices(words, k=60)
        if i % 6 == 0:
            text[::10] = ["zurgh"] * 6  # An invented insult.
        texts[i] = " ".join(text)
        labels.append((i, 1, int(i % 6 == 0)))
    texts[601], texts[602], texts[603] = texts[1], texts[1].replace(" ", "  "), texts[2] + " tail"
    root = work_dir(spark, "test-corpus")
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    clean = {i for i in range(600) if i % 6}

    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, root)
        assert left.columns == docs.columns, name
    assert {r.doc_id for r in left.collect()} == clean
    packed = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in packed} == clean


def test_pipeline_with_odd_rows(spark):
    rnd = random.Random(7)
    text = [" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4)]
    # Made-up rows: id 5 stands for a near copy of document 3 and for another text; a very long text; repeated rows and NULLs.
    rows = [(3, text[0]), (5, text[0] + " tail"), (5, text[1]), (6, text[2]), (6, text[2]), (7, text[3] * 2000), (8, None), (9, ""), (None, text[2] + " end")]
    columns = "doc_id long, text string, _id int, toxicity string, id_key int, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, n, "x", 1, None, None, 0) for n, (i, t) in enumerate(rows)], columns)
    root = work_dir(spark, "test-corpus")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, root)
        assert left.columns == docs.columns, name
    left = left.collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == sorted(
        [(0, text[2] + " end"), (3, text[0]), (5, text[1]), (6, text[2]), (7, text[3] * 2000), (8, "")])
    assert all(r.toxicity == "x" and rows[r["_id"]] == (r.doc_id, r.text) for r in left)

    docs.limit(0).write.parquet(f"{root}/documents.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
