"""trisketch: triangle counting on large undirected graphs and item-frequency sketching on
streams, as Spark DataFrame and Structured Streaming jobs.

``trisketch.plans`` holds jobs over a folder of tables, ``trisketch.operators`` the DataFrame
operators they are built from, and ``trisketch.streaming`` the continuous queries.
"""

__version__ = "0.1.0"
