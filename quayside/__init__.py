"""quayside: batch landing, conforming and reporting jobs on Spark.

The package turns raw exports (comma CSV, pipe-delimited database dumps, JSON
field lists, Avro schema documents) into Parquet folders and catalog tables,
and answers reporting questions over them.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst can prune, push down and fuse the whole job.

Sub-packages:

* ``sources``   - readers for delimited files, JSON and whole files, tables and SQL
* ``sinks``     - writers for folders and catalog tables (replace, append, merge)
* ``functions`` - column expressions (time zones, numeric text, flags, digests)
* ``operators`` - reusable frame operators (projection, filters, relational,
  versions, graphs, Avro schemas)
* ``plans``     - the end-to-end jobs, each a function of a session and inputs
* ``streaming`` - the same landing and counting jobs as Structured Streaming
* ``cli``       - one command-line sub-command per job (``python -m quayside``)
"""

__version__ = "0.1.0"
