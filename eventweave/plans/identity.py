"""Identity resolution: user ids linked transitively by shared e-mail addresses.

Connected components of the bipartite id-e-mail graph by iterative minimum-label
propagation: every id starts with its own id as label; each round an e-mail takes
the smallest label of its ids and each id the smallest label of its e-mails.
Labels only decrease and converge to the smallest id of the component. Each
round is two partial-then-final aggregates over the distinct (id, e-mail) pairs,
so an e-mail shared by very many ids costs one combined minimum per task,
followed by one pointer-jumping join (an id adopts its label's label), which
makes long chains converge in a logarithmic number of rounds. The lineage is
cut with a reliable checkpoint every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventweave.plans.reports import normalize_name


def normalize_email(email):
    """E-mail for matching: outer white space removed, lower-cased; '' becomes NULL."""
    return F.nullif(normalize_name(email), F.lit(""))


def identity_resolution(events: DataFrame, max_rounds: int = 100) -> DataFrame:
    """One row per non-NULL id: its group (smallest linked id) and the group size."""
    nodes = events.where(F.col("id").isNotNull()).select("id").distinct()
    pairs = (events.where(F.col("id").isNotNull())
             .select("id", normalize_email(F.col("user_email")).alias("email"))
             .where(F.col("email").isNotNull()).distinct().checkpoint())
    labels = pairs.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    for _ in range(max_rounds):
        email_label = (pairs.join(labels, on="id").groupBy("email").agg(F.min("label").alias("elabel")))
        proposed = (pairs.join(email_label, on="email").groupBy("id").agg(F.min("elabel").alias("new_label")))
        stepped = (labels.join(proposed, on="id", how="left")
                   .select("id", F.least(F.col("label"), F.coalesce(F.col("new_label"), F.col("label")))
                           .alias("label"), F.coalesce(F.col("new_label") < F.col("label"), F.lit(False))
                           .alias("changed")))
        # Pointer jumping: an id takes its label's label when smaller, halving chain lengths.
        parents = stepped.select(F.col("id").alias("_pid"), F.col("label").alias("_plabel"))
        updated = (stepped.join(parents, stepped["label"] == parents["_pid"], "left")
                   .select("id", F.least(F.col("label"), F.coalesce(F.col("_plabel"), F.col("label"))).alias("label"),
                           (F.col("changed") | F.coalesce(F.col("_plabel") < F.col("label"), F.lit(False)))
                           .alias("changed"))
                   .checkpoint())
        changed = updated.where(F.col("changed")).limit(1).count()
        labels = updated.select("id", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"identity resolution did not converge in {max_rounds} rounds")
    grouped = nodes.join(labels, on="id", how="left").select(
        "id", F.coalesce(F.col("label"), F.col("id")).alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, on="group_id").select("id", "group_id", "group_size")
