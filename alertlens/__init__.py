"""alertlens: Spark-native analytics for security-operations alert feeds.

The package turns a raw alert feed, an asset inventory and an analyst roster
into validated, enriched alerts, scorecard tables and volume-spike scores.
Every step is a DataFrame transformation built from Spark SQL expressions, so
the same code runs on a laptop and on a large cluster.

Layout:

- ``sources``   readers and writers with declared schemas
- ``functions`` column expressions (text typing, rates, rolling statistics)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     named queries over a table folder, each with a DuckDB SQL
                statement of what it returns
- ``streaming`` incremental jobs over delivery batches
"""

__version__ = "0.1.0"
