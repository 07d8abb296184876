"""kestrel: DataFrame-in, DataFrame-out analytics jobs on Spark.

Web-log traffic, text counting, relational reports, sampling, graph ranking,
feature engineering, model training and evaluation, keyed-table maintenance
and micro-batch stream processing, all expressed with Spark SQL, ``pyspark.ml``
and Structured Streaming so that Catalyst plans the work.
"""

__version__ = "0.1.0"
