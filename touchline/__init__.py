"""touchline: tournament analytics on Spark.

Raw match, team and player deliveries become bronze tables, then a silver
team-match table and a silver player table, then gold results: standings,
scorer rankings, attacking and shooting efficiency, discipline, comebacks and
weighted player ratings, plus filterable reports, data checks, version-aware
competition analytics, ingestion of delivered CSV text and streaming upkeep.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst can prune, push down and pre-aggregate, and the
same code runs on one laptop or on a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
