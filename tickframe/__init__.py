"""tickframe: exchange tick dumps to research tables on Spark.

Subpackages: ``functions`` (Column expressions), ``operators`` (DataFrame operators), ``sources``
(tables, dump parsing, stores), ``plans`` (one function per query over a table folder) and
``streaming`` (Structured Streaming jobs).
"""
