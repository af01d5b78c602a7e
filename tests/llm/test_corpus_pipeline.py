"""The whole pipeline on made-up documents; the "insults" are nonsense words."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(6)
    words = [a + b for a in ("ba", "lo", "mi", "ter", "on") for b in ("ka", "su", "ro", "ne", "ti")]
    rows = []
    for i in range(240):
        lines = [" ".join(rng.choices(words, k=12)) for _ in range(5)]
        if i % 4 == 0:
            lines[2] += " zgrukk" + rng.choice(["a", "en", "ur"])
        rows.append((i, "\n".join(["Subscribe now", *lines]), "en", f"site{i % 2}", 0))
    rows += [(1000 + i, rows[1][1], "en", "site1", 0) for i in range(3)] + [(2000, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], scratch))
        assert kept[-1].columns == docs.columns, name
    ids = [{row.doc_id for row in stage.select("doc_id").collect()} for stage in kept]
    toxic = {i for i in range(0, 240, 4)}
    assert len(ids[0] - ids[1] - toxic) <= 3 and len(toxic & ids[1]) <= 3
    assert ids[2] == ids[1] and kept[2].filter("text like '%Subscribe%'").count() == 0
    assert ids[2] - ids[3] == {1000, 1001, 1002} & ids[2]
    packed = corpus_pipeline.run(spark, scratch)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == ids[3]


def test_one_of_many_copies_stays_with_its_text(spark, scratch):
    rng = random.Random(8)
    words = [a + b for a in ("ba", "lo", "mi", "ter", "on") for b in ("ka", "su", "ro", "ne", "ti")]
    texts = ["\n".join(" ".join(rng.choices(words, k=12)) for _ in range(5)) for _ in range(201)]
    toxic = {i for i in range(200) if i % 4 == 0}
    rows = [(i, text + " zgrukka" * (i in toxic), "en", "site", 0) for i, text in enumerate(texts)]
    rows += [(1000 + i, texts[200], "en", "site", 0) for i in range(99)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(200)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    # The columns that the operators add may be there already.
    docs = spark.read.parquet(f"{scratch}/documents.parquet").selectExpr("*", "'own' toxicity", "'own' lines_removed")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert {tuple(r) for r in docs.select("toxicity", "lines_removed").distinct().collect()} == {("own", "own")}
    assert [(r.doc_id, r.text) for r in docs.filter("doc_id >= 200").collect()] == [(200, texts[200])]
    packed = corpus_pipeline.run(spark, scratch)
    assert [r.doc_id for r in packed.filter("doc_id >= 200").select("doc_id").distinct().collect()] == [200]
