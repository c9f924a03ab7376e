"""Log and user-behaviour analytics on PySpark.

* ``sources`` — table, line, feed, socket, sequence and JDBC readers; sinks.
* ``functions`` — column expressions for splitting, trimming and time parsing.
* ``operators`` — DataFrame-to-DataFrame operators: parsers, sliding-window
  counts and rankings, web-log and app-log processing, scores, login
  patterns, word and number streams, the department hierarchy.
* ``plans`` — named jobs ``(spark, data_dir) -> DataFrame`` with the DuckDB
  SQL that states their expected results.
* ``streaming`` — Structured Streaming forms of the windowed and stateful jobs.

``python -m logweave <job> <data_dir> <out>`` runs one job from the shell.
"""
