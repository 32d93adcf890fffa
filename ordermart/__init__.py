"""ordermart: a marketplace extract -> star schema library on Apache Spark.

Raw order, buyer, item, payment, review, product, seller and location
extracts become an order fact, a review fact and three dimensions, plus the
audits, analytics and streaming views a data team runs over them.
"""

__version__ = "0.1.0"
