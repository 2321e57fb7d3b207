"""inkgraph: batch and streaming text and graph analytics on Spark DataFrames.

Text jobs turn a corpus of lines into word counts, bigram and co-occurrence
statistics, inverted indexes and TF-IDF weights. Graph jobs parse line-based
adjacency and edge-list files and run breadth-first search, weighted shortest
paths, connected components and PageRank. Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions, so Catalyst plans
and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
