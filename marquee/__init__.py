"""marquee: batch recommendation analytics on Spark.

Load and clean movie ratings, profile users and the catalog, train and tune a
non-negative matrix-factorisation model, recommend by model score, by genre
similarity for cold-start users or by a blend of both, evaluate the lists,
and publish them as tables for bulk lookup. Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark SQL expressions.
"""

__version__ = "0.1.0"
