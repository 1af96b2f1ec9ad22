"""bizlens: entity-level analytics for business-directory data on Apache Spark.

The library turns raw business, status-snapshot and event tables (reviews, tips,
check-ins, users) into cleaned tables, per-business feature rows, segment reports,
tree-model evaluations and continuously updated streaming rollups.  Every job is
expressed with the DataFrame API so Catalyst and adaptive execution choose the
physical plan; Python only runs small per-row helpers where Spark has no built-in.
"""

__version__ = "0.1.0"
