"""martkit: turn landed retail order files into a checked star schema and report on it, on Spark.

The library is a set of DataFrame functions:

* ``martkit.functions``  column expressions (mixed-layout dates, cent-exact money, date keys)
* ``martkit.sources``    raw and warehouse table readers, CSV and Parquet zones, typed staging
* ``martkit.operators``  cleaning, deduplication, star building, quality rules, merges,
                         approximate summaries and synthetic data
* ``martkit.plans``      reports, profiling, the gated publish and the warehouse load
* ``martkit.streaming``  Structured Streaming versions of the ingest jobs
* ``martkit.jobs``       one function per job, taking ``(spark, folder)``
"""

__version__ = "0.1.0"
