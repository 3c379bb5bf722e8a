"""relworks: relational jobs for a video-hosting site, written as Spark DataFrame code.

Layout:
  sources/    reading the declared tables and writing snapshots, archives and views
  functions/  column expressions (display names, greetings, ages, legacy dates, text keys)
  operators/  generic DataFrame operators (ordering with positions, products, dense ids,
              graph walks, integrity checks, cascades)
  plans/      the site's jobs: reports, feeds, social graph, reactions, ingestion, maintenance
  streaming/  Structured Streaming versions of the audit log, reaction counters and feeds
"""

__version__ = "0.1.0"
