"""tidewater: DataFrame operators and Spark jobs that turn raw tables and streams
into clean, checked, analysis-ready data.

Subpackages:

* ``sources``   - table, CSV, JDBC and message-stream readers and writers
* ``functions`` - column expressions (cleaning, parsing, money, banding)
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, quality
  rules, ranking, validation, features and models)
* ``streaming`` - incremental ingest, streaming clean, keyed upserts and
  running aggregates on Structured Streaming
* ``plans``     - end-to-end jobs composed from the above (medallion layers,
  flights, retail, health and accidents)
"""

__version__ = "0.1.0"
