"""The deletion risk model: scores are probabilities, and held-out users rank better than chance."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from eventweave import jobs
from eventweave.plans import risk
from eventweave.sources.tables import read_table


def test_later_deletions_of_held_out_users_rank_above_chance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    features = risk.labelled_features(read_table(spark, folder, "event_records"),
                                      read_table(spark, folder, "organizations"))
    held_out = F.pmod(F.xxhash64("id"), F.lit(10)) < 3
    scored = risk.score(risk.train(features.where(~held_out)), features.where(held_out))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="deletion_risk",
                                        metricName="areaUnderROC").evaluate(scored)
    print("held-out AUC", auc)
    assert auc > 0.55


def test_scores_every_active_user_once(spark, small_dir):
    scored = jobs.deletion_risk_model(spark, small_dir)
    state = jobs.user_current_state(spark, small_dir)
    assert scored.count() == state.where(~F.col("is_deleted")).count()
    assert scored.select("id").distinct().count() == scored.count()
    bounds = scored.agg(F.min("deletion_risk"), F.max("deletion_risk")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
