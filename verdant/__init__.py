"""verdant: Spark jobs for grow-room yield analysis, trip-record reloads, typed
table loading and batch or streaming trip-duration scoring.

Every job is written with the DataFrame, SQL, MLlib and Structured Streaming
APIs. Functions take DataFrames (or table paths) and return DataFrames; jobs
that persist results take the target locations as arguments.
"""

__version__ = "0.1.0"
