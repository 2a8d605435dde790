"""tabforge: tabular machine learning on Spark.

Reads delimited landing files and typed tables, cleans and recodes columns,
builds feature vectors, makes repeatable splits, trains trees, forests,
feed-forward networks, linear SVMs, logistic regressions and k-means, and
returns predictions, metrics and model parameters as ordinary DataFrames.

Sub-packages:

* ``sources``    -- table readers, landing-line parsers, file loads and sinks
* ``functions``  -- column expressions (recoding, hashing, strict number parsing)
* ``operators``  -- DataFrame operators (latest row per key, profiles,
  dictionaries, splits, clustering, classifiers, model tables)
* ``plans``      -- end-to-end jobs over the contact, flower, wholesale and
  landing tables
* ``streaming``  -- Structured Streaming jobs over delivery streams
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
