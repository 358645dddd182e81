"""Citation analytics on Spark.

Counts citations over scholarly publication records, credits them to authors,
computes each author's Hirsch index, builds the first-author collaboration
network, and maintains keyed result tables, all as DataFrame plans that Spark
partitions and shuffles.
"""

__version__ = "0.1.0"
