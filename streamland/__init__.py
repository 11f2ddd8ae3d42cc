"""streamland: event-ingestion jobs on Spark.

Four jobs, expressed with DataFrames, Spark SQL and Structured Streaming:

* router   - validate JSON envelopes and write their payloads as cells of the
             destination table each envelope names;
* loader   - type comma-separated subscriber lines and append them to a
             relational table;
* lander   - land JSON person events in a day-partitioned Parquet table and
             commit each written partition;
* profiler - merge two activity streams into per-user profiles (latest
             attributes, registration time, active days) and upsert them.

Column functions live in ``streamland.functions``, readers in
``streamland.sources``, table operators in ``streamland.operators``, writers in
``streamland.sinks``, streaming jobs in ``streamland.streaming`` and the named
jobs that read a folder of tables in ``streamland.plans``.
"""

__version__ = "0.1.0"
