"""shelfcast: retail sales preparation and demand forecasting on Spark.

The library turns the delivered retail feeds (sales lines, catalogue, allow-list,
stock-outs, the raw price-list export and promotions) into a cleaned, enriched and
profiled sales table, and trains and scores a boosted-tree demand model on it.

Every step is a Spark DataFrame plan: ``functions`` holds column expressions,
``sources`` reads and writes feeds, ``operators`` holds DataFrame -> DataFrame
transforms, ``plans`` composes them into jobs, and ``streaming`` runs the
cleaning and enrichment continuously over arriving sales files.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming", "jobs"]
