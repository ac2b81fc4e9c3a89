"""codetally: source-code metrics over large collections of repositories, on Spark.

The library turns landed repository trees (or Git URLs, or local source
trees) into DataFrames of per-file syntax facts and aggregates them into
per-repository reports.  Everything is a ``DataFrame -> DataFrame`` step:

* ``codetally.sources``   - tables, URL lists, tree scans, Git fetch, JSON sinks
* ``codetally.functions`` - Column expressions for text, JSON, and the per-file parse helper
* ``codetally.operators`` - file selection, cleaning, parsing, metrics and aggregates
* ``codetally.plans``     - complete jobs that read tables and write results
* ``codetally.streaming`` - the queue-driven incremental jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
