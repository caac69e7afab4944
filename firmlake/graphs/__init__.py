"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is materialised in the shared scratch folder and the previous one is released. This truncates
lineage, so losing an executor only recomputes part of one iteration. High-degree nodes are handled with salted
joins and map-side partial aggregation; adjacency lists are never collected.
"""
