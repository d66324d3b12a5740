"""tillroll: a retail sales star schema kept up to date with Spark.

A daily noon run refreshes the customer dimension, then the product
dimension, then appends newly arrived receipt lines to the sales fact,
stopping at the first failed step.  Around that core the package offers
batch and streaming loads, data checks, history tables and the reports a
sales team reads from the warehouse.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
