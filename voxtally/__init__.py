"""Community poll analytics on Spark.

Polls live in groups of a community site; users vote once per poll and may
change or withdraw their vote.  This package computes vote tallies, result
shares and visibility, listing pages, permission checks, the vote-log fold
(cast / change / withdraw / repeat) in batch and in Structured Streaming,
change sets such as cascading deletes and user merges, top-poll scores and
search documents.  Every operator is a function from DataFrames to
DataFrames built on Spark SQL built-ins; jobs in :mod:`voxtally.plans` wire
them to tables on disk.
"""

__version__ = "0.1.0"
