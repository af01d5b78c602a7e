"""Training runs of several requests, saved pairs, hot words and intermediate tables."""

from __future__ import annotations

import math
import os

import pytest
from conftest import write_phrases

from polarity import session
from polarity.operators import profiling
from polarity.plans import training
from polarity.sources import models as model_source


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up phrases whose words tell their class, and made-up training requests."""
    words = ["dreadful boring", "chair table", "wonderful moving"]
    rows = [(i, i, f"{words[i % 3]} film {i % 7}", i % 3 * 2) for i in range(1, 121)]
    folder = write_phrases(spark, str(tmp_path_factory.mktemp("corpus")), rows)
    # One request sees all rows, one a single row without frequent terms, one is refused.
    spark.createDataFrame([(5, "2026-03-01", 120, 6, 0.3), (6, "2026-03-02", 1, 2, 0.3), (7, "2026-03-03", 0, 2, 0.3)],
                          "run_id long, at string, n_samples int, epoch int, lr double").selectExpr(
        "run_id", "timestamp(at) as requested_at", "n_samples", "epoch", "lr").write.parquet(
        os.path.join(folder, "train_requests.parquet"))
    return folder


def test_metrics_of_all_runs(spark, corpus):
    got = {(r.run_id, r.model): r for r in training.train_run_metrics(spark, corpus).collect()}
    assert set(got) == {(run, kind) for run in (5, 6) for kind in ("tfidf", "ngram")}
    for kind in ("tfidf", "ngram"):
        done, failed = got[5, kind], got[6, kind]
        assert done.status == "done" and done.class_counts == [40, 40, 40] and len(done.losses) == 6
        assert done.losses[-1] < done.losses[0] and done.test_accuracy == 1.0
        assert failed.status == "error" and failed.class_counts == [0, 1, 0]
        assert failed.losses is None and failed.train_accuracy is None


def test_runs_go_on_after_one_that_fails(spark, corpus, scratch, monkeypatch):
    os.symlink(os.path.join(corpus, "phrases.parquet"), os.path.join(scratch, "phrases.parquet"))
    spark.createDataFrame([(i, f"2026-03-0{i}", 120, 1, 0.1 * i) for i in (1, 2, 3)],
                          "run_id long, at string, n_samples int, epoch int, lr double").selectExpr(
        "run_id", "timestamp(at) as requested_at", "n_samples", "epoch", "lr").write.parquet(
        os.path.join(scratch, "train_requests.parquet"))
    run = training.run_training

    def fails_at_second(*args, lr, **others):
        if lr == 0.2:
            raise RuntimeError("made up for the test")
        return run(*args, lr=lr, **others)

    monkeypatch.setattr(training, "run_training", fails_at_second)
    status = {r.run_id: r.status for r in training.train_run_metrics(spark, scratch).collect()}
    assert status == {1: "done", 2: "error", 3: "done"}


def test_a_saved_pair_scores_by_its_path(spark, corpus, scratch):
    run = training.run_training(spark, corpus, n_samples=None)
    pair = [spark.read.parquet(os.path.join(run.out_dir, name)) for name in ("models", "model_terms")]
    target = model_source.save_model_pair(spark, *pair, scratch)
    rows = training.saved_model_scoring(spark, corpus, scratch).collect()
    assert len(rows) == 120 and all(r.tfidf_pred == r.ngram_pred == r.doc_id % 3 for r in rows)
    assert all(math.isclose(sum(r.tfidf_proba), 1) and r.word_scores for r in rows)
    os.truncate(os.path.join(target, model_source.SETTINGS_FILE), 0)
    with pytest.raises(Exception, match="(?i)incomplete|checksum"):
        training.saved_model_scoring(spark, corpus, scratch)


def test_sizes_without_grams_are_reported(spark):
    clean = spark.createDataFrame([(1, ["film"]), (2, [])], "doc_id long, tokens array<string>")
    assert sorted(map(tuple, profiling.approx_vocabulary_size(clean).collect())) == [(1, 1, 1), (2, 0, 0)]


def test_released_tables_are_gone(spark):
    session.bucketed_table(spark.range(10), "id", "numbers")
    folders = list(session._written.values())
    session.release_tables(spark)
    assert not session._written and not [t for t in spark.catalog.listTables() if t.name.startswith("numbers_")]
    assert folders and not any(os.path.exists(f.removeprefix("file:")) for f in folders)


def test_runs_with_equal_rows_and_settings_share_their_work(spark, corpus, scratch, monkeypatch):
    os.symlink(os.path.join(corpus, "phrases.parquet"), os.path.join(scratch, "phrases.parquet"))
    spark.createDataFrame([(1, "2026-03-01", 120, 1), (2, "2026-03-02", 500, 1)],
                          "run_id long, at string, n_samples int, epoch int").selectExpr(
        "run_id", "timestamp(at) as requested_at", "n_samples", "epoch", "0.3D as lr").write.parquet(
        os.path.join(scratch, "train_requests.parquet"))
    prepare, prepared = training.training_data, []
    monkeypatch.setattr(training, "training_data", lambda *args: prepared.append(prepare(*args)) or prepared[-1])
    runs = training.train_request_runs(spark, scratch).collect()
    assert len(prepared) == 1 and len(prepared[0].fits) == 2
    assert sorted(r.run_id for r in runs) == [1] * 4 + [2] * 4


def test_a_publication_time_may_be_text(spark, corpus, scratch):
    training.train_and_compare(spark, corpus, scratch, epochs=1, published_at="2026-03-05 06:07:08")
    models = spark.read.parquet(os.path.join(scratch, "models"))
    assert models.where("published_at = timestamp'2026-03-05 06:07:08'").count() == 2
