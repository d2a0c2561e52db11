"""dwell: hourly article engagement from raw visit logs, on Apache Spark.

Subpackages:

* :mod:`dwell.functions`  column expressions (validation, time floors, exact text)
* :mod:`dwell.operators`  DataFrame operators: decoding, sessions, summaries, reports
* :mod:`dwell.sources`    table and log-folder readers, working folders
* :mod:`dwell.plans`      the pipeline, batch jobs, incremental store, ready-made queries
* :mod:`dwell.streaming`  streaming jobs over arriving log files and the typed feed
"""

__version__ = "0.1.0"
