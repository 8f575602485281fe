"""fareflow: taxi, toll and ATM event jobs on Spark.

The library turns monthly trip files and topic captures (the envelope rows a
topic reader receives) into typed tables, windowed revenue and tip totals,
stream-wide and per-zone sessions, consumer-group offset reports and data
quality reports.  Every job is a DataFrame plan, so the same operators serve a
bounded table and a Structured Streaming source.

Layout:

* ``fareflow.sources``    reading trip files, topic captures and envelope streams
* ``fareflow.functions``  column expressions: time conversions, JSON and line codecs
* ``fareflow.operators``  DataFrame -> DataFrame building blocks
* ``fareflow.plans``      the named jobs, each ``(spark, data_dir) -> DataFrame``
* ``fareflow.live``  live runners and idempotent sinks
"""

__version__ = "0.1.0"
