"""millrace: batch and streaming analytics jobs written on Spark DataFrames.

The package is organised by layer:

* ``sources``   - loaders that turn raw text, JSON, wide-column cells and message
  tables into typed DataFrames, keeping rejected input in a quarantine.
* ``functions`` - Column expressions shared by the loaders and operators.
* ``operators`` - DataFrame-to-DataFrame building blocks (counts, sets, graphs,
  model fitting and evaluation).
* ``streaming`` - Structured Streaming jobs with checkpointed, retry-safe sinks.
* ``plans``     - the named jobs: each takes ``(spark, tables_dir)`` and returns a
  DataFrame over the tables found in that folder.
"""

__version__ = "0.1.0"
