"""Deletion risk: a model that scores active users by how likely they are to be deleted.

Features are aggregates of a user's events, the latest state and the
organization: its active size and its age. To learn, the history is cut at a
date: features come from the events before it, labels from the deletions after
it, so nothing a feature sees depends on the label. The model (a logistic
regression, trained with MLlib over the feature rows) then scores the users who
are active at the end of the history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from eventweave.functions.timestamps import epoch_micros
from eventweave.plans.reports import DELETED, UPDATED, normalize_name, user_current_state

DAY_MICROS = 86_400_000_000
FEATURES = ["log_events", "updates_share", "plans", "user_types", "tenure_days", "is_admin", "is_creator",
            "plan_enterprise", "plan_medium", "plan_none", "log_org_users", "org_age_years", "org_known"]


def user_features(events: DataFrame, orgs: DataFrame) -> DataFrame:
    """One row per user active after the given events: id, organization, state and the feature columns."""
    timed = events.where(F.col("id").isNotNull() & F.col("received_at").isNotNull())
    activity = (timed.where(F.coalesce(F.col("event_type") != DELETED, F.lit(True))).groupBy("id").agg(
        F.count(F.lit(1)).alias("active_events"),
        F.count(F.when(F.col("event_type") == UPDATED, 1)).alias("updates"),
        F.count_distinct("plan_name").alias("plans"),
        F.count_distinct("user_type").alias("user_types"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")))
    state = user_current_state(events).where(~F.col("is_deleted")).drop("events")
    org_users = state.groupBy("organization_name").agg(F.count(F.lit(1)).alias("org_users"))
    org_created = (orgs.where(F.col("organization_name").isNotNull())
                   .groupBy(normalize_name(F.col("organization_name")).alias("_org"))
                   .agg(F.min("created_at").alias("org_created_at")))
    joined = (state.join(activity, on="id", how="left")
              .join(org_users, on="organization_name", how="left")
              .withColumn("_org", normalize_name(F.col("organization_name")))
              .join(org_created, on="_org", how="left"))
    plan = F.col("plan_name")
    return joined.select(
        "id", "organization_name", "user_type", "plan_name", F.coalesce(F.col("active_events"), F.lit(0)).alias("events"),
        F.log1p(F.coalesce(F.col("active_events"), F.lit(0))).alias("log_events"),
        (F.coalesce(F.col("updates"), F.lit(0))
         / F.greatest(F.coalesce(F.col("active_events"), F.lit(0)), F.lit(1)))
        .alias("updates_share"),
        F.coalesce(F.col("plans"), F.lit(0)).cast("double").alias("plans"),
        F.coalesce(F.col("user_types"), F.lit(0)).cast("double").alias("user_types"),
        F.coalesce((epoch_micros(F.col("last_at")) - epoch_micros(F.col("first_at"))) / F.lit(float(DAY_MICROS)),
                   F.lit(0.0)).alias("tenure_days"),
        (F.col("user_type") == "Admin").cast("double").alias("is_admin"),
        (F.col("user_type") == "Creator").cast("double").alias("is_creator"),
        F.coalesce(plan == "Enterprise", F.lit(False)).cast("double").alias("plan_enterprise"),
        F.coalesce(plan == "Medium", F.lit(False)).cast("double").alias("plan_medium"),
        plan.isNull().cast("double").alias("plan_none"),
        F.log1p(F.coalesce(F.col("org_users"), F.lit(0))).alias("log_org_users"),
        F.coalesce((epoch_micros(F.col("last_event_at")) - epoch_micros(F.col("org_created_at")))
                   / F.lit(365.25 * DAY_MICROS), F.lit(0.0)).alias("org_age_years"),
        F.col("org_created_at").isNotNull().cast("double").alias("org_known")).fillna(0.0, subset=FEATURES)


def labelled_features(events: DataFrame, orgs: DataFrame, past_share: float = 0.7) -> DataFrame:
    """Features of the users active at a cut-off date, with ``label`` 1.0 for those deleted later.

    The date is the one that leaves about ``past_share`` of the timed events before it.
    """
    time = epoch_micros(F.col("received_at"))
    cut = F.lit(events.select(F.percentile_approx(time, past_share)).first()[0])
    deleted = (events.where((time >= cut) & (F.col("event_type") == DELETED) & F.col("id").isNotNull())
               .select("id", F.lit(1.0).alias("label")).distinct())
    return user_features(events.where(time < cut), orgs).join(deleted, "id", "left").fillna(0.0, subset=["label"])


def train(features: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                            probabilityCol="probability")
    return Pipeline(stages=[assembler, lr]).fit(features)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Deletion risk (probability of the deleted class) per row."""
    scored = model.transform(features)
    return scored.withColumn("deletion_risk", vector_to_array(F.col("probability"))[1])


def deletion_risk(labelled: DataFrame, current: DataFrame) -> DataFrame:
    """Train on :func:`labelled_features` and score the users of :func:`user_features`."""
    return score(train(labelled), current).select("id", "organization_name", "user_type", "plan_name", "events",
                                                  "deletion_risk")
