"""vitrine: a Spark-native retail warehouse and analytics library.

Raw marketplace files (customers, sellers, products, orders, order lines and
reviews) are cleaned, quarantined and loaded into a star schema of four
dimensions and two facts; analytical queries, time-series statistics and a
boosted-tree sales forecast run on top. Every public function takes and
returns Spark DataFrames, so Catalyst plans the whole job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
