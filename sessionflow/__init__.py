"""Clickstream and memory-telemetry analytics on Apache Spark.

Page visits are cleaned, categorized, sessionized and as-of joined to memory samples. Sessions are
clustered into behaviour types, a recurrent network predicts the next category, and the results
feed rule-based recommendations for each user.
"""

__version__ = "0.1.0"
