"""paysift: card-payment and customer analytics on Spark DataFrames.

The library loads raw customer, card, payment, category-code and fraud-label
sources, types and cleans them, and builds reporting tables ("marts") and
analyses on top. Every function is a plain DataFrame transformation; the
caller owns the SparkSession and the paths.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "queries"]
