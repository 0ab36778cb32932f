"""Event-risk modelling on Spark.

Estimate how likely an event is from the conditions observed around it -- the
chance of a wildfire given a day's weather -- with Spark DataFrames:

* ``sources``   declared schemas, typed loads, a table store with namespaces
* ``functions`` Column-level helpers: geometry, hashing, scoring, normal quantiles
* ``operators`` reusable DataFrame operators: spatial covers join, exact samples,
  standardization, distributed logistic regression, evaluation, diagnostics,
  the model registry
* ``plans``     the fire/weather jobs built from those operators
* ``streaming`` Structured Streaming jobs that score, label and merge arriving rows
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
