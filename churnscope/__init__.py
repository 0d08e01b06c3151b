"""churnscope: customer-retention analytics on Spark.

From a log of timestamped customer interactions, churnscope cleans and profiles
events, builds point-in-time behavioural features and future-inactivity labels
over many snapshots, trains and backtests calibrated logistic models, and turns
scores into risk buckets and contact lists. Every step is a DataFrame-to-DataFrame
operator, so Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
