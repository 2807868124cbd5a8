"""mrrlake: subscription-revenue analytics on Apache Spark.

The library turns raw billing extracts (users, live subscriptions, dated
extracts and a change feed) into a versioned subscription history (a type 2
slowly changing dimension), a labelled MRR movement fact, a customer
dimension, data-quality checks and revenue reports. Every operator is a
DataFrame-in, DataFrame-out function that Spark plans and runs; only the jobs
in ``mrrlake.plans`` and ``mrrlake.streaming`` touch storage.
"""

__version__ = "0.1.0"
