"""tagwise: find merchant and location names in search queries with Spark.

The library turns hand-kept place lists, merchant listings and address exports
into a labelled name corpus, builds n-gram features, trains Spark ML
classifiers, and picks at most one location and one merchant for every search
query, in batch or as a Structured Streaming job.

Every public function takes and returns DataFrames (or writes tables), so the
work is planned by Catalyst and runs wherever the session runs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
