"""weft: table, text and graph analytics on Spark DataFrames.

Modules:
  sources     readers and writers for text, key/value, CSV and catalog tables,
              plus a seeded pair generator
  functions   column expressions (field splitting, id sets, sentences)
  operators   property graphs, degrees, messages, PageRank, components,
              positional ordering
  plans       complete jobs over the call, social, text, student and point
              tables, each with a query function of (spark, data_dir)
  streaming   incremental versions of the call-cleaning, counting and
              ingest jobs
"""

__version__ = "0.1.0"
