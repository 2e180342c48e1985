"""rolegraph: structure in groups and their members, as Spark DataFrame jobs.

The library answers four questions about league data:

* which role an entity (player) fills in a period, by scaling, PCA and k-means
  (``plans.players``);
* which groups (team seasons) are built alike, by turning member lists into role
  signatures and clustering them with k-medoids on edit distance
  (``plans.signatures``, ``plans.styles``);
* which roles occur together, by FP-growth and association rules
  (``plans.styles``);
* who is central in a weighted interaction (passing) network, by degrees, label
  propagation and PageRank (``plans.networks``).

Every operator is a function from DataFrames to DataFrames built on Spark SQL and
MLlib; the iterative ones (k-medoids, label propagation, PageRank) are DataFrame
loops that cut lineage with reliable checkpoints.
"""

__version__ = "0.1.0"
