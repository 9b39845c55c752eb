"""luxlake: Spark jobs for geotagged light-sensor telemetry.

A fleet of devices samples light levels, reduces the samples to one value per
publish period, and publishes them as JSON messages.  Subscribers store each
message as a document in a primary and a backup store.  This package turns
those raw samples, messages and documents into clean readings, dashboard
answers and one regression model per quarter hour of the day, all as
DataFrame jobs that run on any Spark cluster.

Modules:

* ``luxlake.sources``   declared schemas, table readers, export unnesting, sinks
* ``luxlake.functions`` Column-level parsing, formatting and JSON coding
* ``luxlake.operators`` reusable DataFrame transformations
* ``luxlake.streaming`` Structured Streaming jobs
* ``luxlake.plans``     end-to-end jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
