"""The site's jobs. Each public job takes ``(spark, base)``, where ``base`` is the folder that
holds the tables, plus keyword parameters; the DataFrame-level building blocks beside them
take DataFrames so they can be reused on any snapshot or stream."""
