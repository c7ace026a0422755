"""reelhouse: layered (bronze, silver, gold) film-catalogue tables on Spark.

The package turns raw tab-separated catalogue dumps into cleaned, deduplicated
and validated tables and answers the catalogue's analytical questions
(popularity, top titles per genre, top directors and many reports) as Spark
DataFrame plans.

Layout:

* ``functions`` - column expressions: value parsing, markers, scores, rounding.
* ``operators`` - generic DataFrame -> DataFrame steps: cleaning, dedup,
  ranking, upsert, quality checks, graph algorithms.
* ``sources`` - raw tables, TSV reading, dated snapshots, versioned tables,
  CSV export.
* ``plans`` - the catalogue datasets and jobs built from the operators.
* ``streaming`` - Structured Streaming jobs over delivered dump lines.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
