"""boxtally: statistical aggregates over regulatory reporting data, on Spark.

An aggregate is a named equation over report box codes. Each box code has a
signature in the box mapping (one value per dimension); the boxes of an
equation merge into one filter (OR within a dimension, AND across dimensions)
and the aggregate is the sum of fact amounts that pass it.  Every job here
evaluates all equations at once, in one Spark plan per job.
"""

__version__ = "0.1.0"
