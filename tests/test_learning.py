"""Held-out checks of the learned helpers."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from builder import CatalogBuilder
from shelfcheck import session
from shelfcheck.plans import learning
from shelfcheck.sources import load_catalog


def test_format_prediction_beats_majority_on_held_out_records(spark, data_root):
    catalog = load_catalog(spark, os.path.join(data_root, "sf0.01"))
    labelled = learning.single_format(learning.live_copy_tokens(catalog))
    train, test = labelled.filter(learning.in_half(0)), labelled.filter(learning.in_half(1))
    indexer, model = learning.format_model(train)
    predicted = model.transform(test).withColumn("truth", F.col("format"))
    names = indexer.labels
    hits = predicted.select(
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1).alias("guess"), "truth"
    )
    accuracy = hits.select(F.avg((F.col("guess") == F.col("truth")).cast("double"))).first()[0]
    majority = test.groupBy("format").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.05


def test_format_prediction_covers_every_live_copy(spark, data_root):
    catalog = load_catalog(spark, os.path.join(data_root, "sf0.001"))
    out = learning.copy_format_prediction(catalog)
    live = catalog.item_copy.filter(~F.col("deleted")).join(
        catalog.call_number.filter(~F.col("deleted")).select(F.col("id").alias("call_number"), "record"), "call_number"
    ).join(catalog.record_entry.select(F.col("id").alias("record")), "record")
    assert out.count() == live.count()
    assert out.filter("mismatch AND flagged").count() == 0


def test_dismissal_model_learns_a_clear_signal(spark):
    # Made-up findings: reviewers dismiss DVD findings shelved at "Staff Desk".
    b = CatalogBuilder()
    for i in range(60):
        at_desk = i % 2 == 0
        copy = b.copy(label="DVD 1", location="Staff Desk" if at_desk else "Stacks")
        if at_desk and i % 4 == 0:
            b.ignore("DVD-mismatch", 10, copy)
    catalog, ignore = b.catalog(spark), b.ignore_sources(spark)
    scored = learning.dismissal_likelihood(catalog, ignore)
    labelled = scored.join(
        learning.finding_features(catalog).select("report_name", "copy_id", "location_name"),
        ["report_name", "copy_id"],
    ).withColumn("desk", (F.col("location_name") == "Staff Desk").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="dismissal_score", labelCol="desk").evaluate(labelled)
    assert auc > 0.9


def test_nothing_to_learn_from(spark):
    b = CatalogBuilder()
    b.copy(formats=("book", "dvd"))
    unlabelled = b.catalog(spark)
    rows = learning.copy_format_prediction(unlabelled).collect()
    assert [(r["predicted_format"], r["mismatch"]) for r in rows] == [(None, False)]
    empty = unlabelled.replace(item_copy=unlabelled.item_copy.limit(0))
    assert learning.copy_format_prediction(empty).count() == 0
    assert learning.dismissal_likelihood(empty, b.ignore_sources(spark)).count() == 0


def test_a_session_without_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_dir", lambda _: None)
    b = CatalogBuilder()
    b.copy()
    assert learning.copy_format_prediction(b.catalog(spark)).count() == 1
