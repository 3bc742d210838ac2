"""crawlscope: web-traffic, crawler and content analytics on Spark.

Subpackages:
  functions  column-expression builders and default rule tables
  sources    table schemas, log store, Markdown source, report sinks
  operators  DataFrame -> DataFrame jobs: ingest, flags, reports, content,
             links, social, behaviour, learning
  plans      admin view, report packs, SQL views
  streaming  continuous ingest with Structured Streaming
  jobs       runnable (spark, folder) entry points with reference SQL
"""

__version__ = "0.1.0"
