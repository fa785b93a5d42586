"""tickspark: the KD (stochastic oscillator) indicator and its quote-cleaning,
windowing, streaming and sink jobs, written as composable Spark DataFrame
operators.

Layout:

* ``functions`` - column expressions shared by the operators (splitting,
  number and time parsing, the K/D fold, ordered prefix scans).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: tick parsing and
  filtering, bars, the indicator, encodings, depth records, text and word
  counting, and the per-record lateness replay.
* ``sources`` / ``sinks`` - table, text, Kafka, JDBC, CSV, bucketed-file and
  cell-table connectors.
* ``streaming`` - Structured Streaming jobs and their stateful processors.
* ``plans`` - end-to-end jobs that read the quote tables from a folder.
"""

__version__ = "0.1.0"
