"""ridelens: trip-record analytics and corpus word counts on Spark DataFrames.

Every operator takes and returns lazy DataFrames built from Spark's built-in
expressions, so the same code runs on a laptop or a cluster and leaves the
physical plan (pushdown, partial aggregation, broadcast) to Catalyst.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
