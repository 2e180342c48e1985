"""Frequent itemsets, association rules and rule-based suggestions (MLlib FP-growth).

FP-growth counts itemsets with Spark's parallel FP-growth, so baskets never
leave the executors; only the mined itemsets and rules, bounded by the
support threshold, form the model. Output arrays are sorted ascending.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_patterns(df: DataFrame, items: str = "items", min_support: float = 0.3, min_confidence: float = 0.3) -> FPGrowthModel:
    """Fit FP-growth on duplicate-free baskets; empty baskets count towards n."""
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence, predictionCol="prediction")
    return fp.fit(df.select(F.col(items).alias(items)))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """``(items, freq)`` with items sorted ascending."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    """``(antecedent, consequent, confidence, lift, support)``, antecedent sorted."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        "consequent",
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
        F.col("support").cast("double"),
    )


def predict_items(model: FPGrowthModel, df: DataFrame, items: str = "items") -> DataFrame:
    """Add ``prediction``: consequents of rules whose antecedent the basket holds,
    minus its own items, sorted; empty when none.

    A containment join: a basket that holds an antecedent holds its rarest item,
    so rules meet distinct baskets on that item alone and the rest is tested on
    the pair. Rules stay distributed, like baskets.
    """
    often = model.freqItemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("item"), "freq")
    rules = model.associationRules.groupBy("antecedent").agg(F.flatten(F.collect_set("consequent")).alias("consequents"))
    rarest = (
        rules.select("antecedent", "consequents", F.explode("antecedent").alias("item")).join(often, "item")
        .groupBy("antecedent", "consequents").agg(F.min_by("item", F.struct("freq", "item")).alias("item"))
    )
    held = df.select(F.col(items).alias("held")).distinct()
    found = (
        held.select("held", F.explode("held").alias("item")).join(rarest, "item")
        .where(F.size(F.array_except("antecedent", "held")) == 0)
        .groupBy("held").agg(F.array_distinct(F.flatten(F.collect_set("consequents"))).alias("suggested"))
    )
    new = F.array_sort(F.array_except("suggested", items))
    return (
        df.join(found, F.col(items) == F.col("held"), "left")
        .withColumn("prediction", F.coalesce(new, F.slice(F.col(items), 1, 0))).drop("held", "suggested")
    )
