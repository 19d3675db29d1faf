"""Recommendation analytics on Spark.

From a rating history, a movie catalogue and viewer demographics, the package
ingests and validates raw data, profiles and cleans it, computes rating
statistics, learns genre embeddings, viewer segments, genre association rules
and a collaborative-filtering model, and serves whole tables of requests:
diversified hybrid recommendations for known viewers, cold-start lists for new
viewers and explained audiences for new titles.

Every operator takes and returns DataFrames and never creates a session.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
