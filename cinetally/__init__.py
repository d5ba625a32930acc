"""cinetally: batch and streaming analytics over movie catalogs, ratings and free text.

The library reads delivered text lines (CSV catalog and rating files, prose files),
parses them with Spark's built-in column functions, and answers questions about them
as lazy DataFrames: per-movie counts and means, rankings, text statistics, upserted
tables, streaming counters and simple recommenders.

Layout:
  functions/  column expressions (CSV field splitting, tokens, formats)
  sources/    readers for line tables and text files, writers for reports and tables
  operators/  DataFrame-in, DataFrame-out building blocks
  plans/      end-to-end jobs taking (spark, data_folder) and returning a DataFrame
  streaming/  Structured Streaming jobs over folders of arriving files
"""

__version__ = "0.1.0"
