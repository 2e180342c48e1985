"""DataFrame operators: relational building blocks, member resolution, sequence
distances, k-medoids, vector clustering, frequent patterns and graph analytics."""
