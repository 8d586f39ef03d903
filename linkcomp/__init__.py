"""linkcomp: connected components and graph statistics for edge tables on Spark.

Edges come from edge-list text (plain or gzip), stored line tables or any
DataFrame; every job is a DataFrame plan, and graph data never passes through
the Spark driver.
"""
