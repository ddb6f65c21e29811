"""tillflow: point-of-sale analytics on Spark.

Baskets and payments from shop tills are joined into completed sales and
rolled up per store, terminal, brand and product in tumbling windows. The same
functions take batch tables and Structured Streaming DataFrames.
"""

__version__ = "0.1.0"
