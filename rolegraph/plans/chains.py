"""End-to-end chains across the four analyses.

* lineups and published roles -> signatures -> style classes;
* player statistics -> learned roles -> signatures (learned roles stand in for
  the published sheets);
* player statistics -> learned roles -> signatures -> style classes -> role
  patterns of one class;
* k-medoids with a capped candidate set, for very many signatures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolegraph.operators import kmedoids as kmed
from rolegraph.plans import players, signatures, styles
from rolegraph.sources.tables import read_table


def lineups_to_style_classes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Signatures built from lineups and published roles, clustered into style classes."""
    sigs = signatures.group_signatures(spark, data_dir)
    return styles.style_classes_of(sigs, k).select("team", "season", "features", "items", "label")


def learned_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    roles = players.role_clusters(spark, data_dir)
    return signatures.signatures_from(read_table(spark, data_dir, "lineups"), roles)


def roles_to_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team signatures built from roles learned from player statistics."""
    return learned_signatures(spark, data_dir)


def roles_to_class_patterns(spark: SparkSession, data_dir: str, label: int = 4) -> DataFrame:
    """Association rules of one style class, all the way from player statistics.

    Statistics -> roles (PCA, k-means) -> signatures from lineups -> style
    classes (k-medoids) -> FP-growth rules within class ``label`` (support 0.5,
    confidence 0.6), ranked by confidence.
    """
    classes = styles.style_classes_of(learned_signatures(spark, data_dir).persist()).persist()
    _, rules = styles.class_patterns(classes, label, 0.5, 0.6)
    return rules


def style_kmedoids_sampled(spark: SparkSession, data_dir: str, k: int = 5, max_candidates: int = 16) -> DataFrame:
    """k-medoids of all signatures with at most ``max_candidates`` (plus the
    incumbent) tried per cluster and round; see :func:`rolegraph.operators.kmedoids.kmedoids`."""
    sigs = styles.signature_load(spark, data_dir)
    return kmed.kmedoids(sigs, "features", k, "token", max_candidates=max_candidates)
