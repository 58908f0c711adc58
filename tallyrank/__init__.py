"""tallyrank: windowed leaderboards on Spark.

Ingest behaviour events, machines and text, count them per key in sliding or
tumbling event-time windows, rank each window, and publish the rankings as
idempotent scored-set upserts.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code serves a batch
backfill and a Structured Streaming job.

Subpackages:

* ``functions``  column expressions (time, tokens, CSV fields, rendering)
* ``sources``    declared schemas, table and file readers, machine ingest
* ``operators``  windowed counts, rankings, lateness, ordering, sketches
* ``sinks``      scored boards, text output, partition-replacing writes
* ``streaming``  the streaming forms of the jobs
* ``plans``      the named jobs, each a function of ``(spark, data_dir)``
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
