"""rareclass: rare-event (fraud) classification on Spark DataFrames.

The library turns a labelled sales table into model-ready rows, trains tree,
boosting and neural classifiers as Spark jobs, scores new sales in batch or as
a stream, and returns metrics, curves and importances as ordinary DataFrames.

Sub-packages:

* ``functions`` - column expressions shared by every job (portable hashes,
  safe ratios, column roles).
* ``sources`` - reading and validating inputs, fitted-model node tables and
  versioned result tables.
* ``operators`` - DataFrame operators: encoding, scaling, sampling, scoring,
  metrics, importances and the learners.
* ``plans`` - whole jobs that chain the operators (prepare, train, evaluate,
  sweep, cross-validate, stack).
* ``streaming`` - Structured Streaming ingestion and scoring.
"""

__version__ = "0.1.0"
