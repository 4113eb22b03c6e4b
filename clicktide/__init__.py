"""clicktide: click-log and text-feed analytics on Spark DataFrames and Structured Streaming.

The library turns raw topic records into typed click tables, ranks the most-clicked ads per
day and area, reports clicks per ad and minute over a trailing hour, and counts tokens per
batch, cumulatively or over sliding windows.  Every job exists in two forms: a batch form over
stored tables (``clicktide.plans``) and a streaming form (``clicktide.streaming``).

Layout:

* ``functions`` -- column expressions (tokenizing, click-line rules, clock labels).
* ``operators`` -- DataFrame -> DataFrame building blocks (record identity, parsing, ranking,
  panes and windows, sketches).
* ``sources`` -- readers and writers: stored tables, topic records, a custom line-feed
  stream source, the dataset queue and the synthetic click generator.
* ``plans`` -- the named batch jobs, each a function of ``(spark, base_dir)``.
* ``streaming`` -- restartable streaming jobs built on the same operators.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
