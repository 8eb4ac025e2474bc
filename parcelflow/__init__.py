"""parcelflow: real-estate event analytics on Spark DataFrames, SQL and Structured Streaming.

Layers:
  sources    readers for stored tables and topic envelopes (batch and stream), and sinks
  functions  column-expression helpers (JSON field conversion, exact rounding, text formats)
  operators  DataFrame -> DataFrame building blocks (decoding, windows, joins, CDC, features)
  plans      ready-to-run jobs that take (spark, data_folder) and return a DataFrame
  streaming  continuous jobs: windowed aggregates, landing, archive, the analytics application
"""

__version__ = "0.1.0"
