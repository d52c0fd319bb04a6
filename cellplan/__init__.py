"""cellplan: coverage-gap analytics and network-investment ranking on Spark.

The package turns tower inventory exports, radio telemetry, a weekly feature
snapshot per hex cell and commercial/geospatial inputs into curated tables,
features, model scores, explanations and a ranked list of candidate builds.
Every operator takes and returns DataFrames; jobs in :mod:`cellplan.plans`
compose them and write partitioned Parquet tables.
"""

__version__ = "0.1.0"
