"""Flight-delay analytics and prediction on Spark.

The package turns airline on-time records into summaries, training features and
a four-class arrival-delay model, and scores prediction requests in daily
batches or from a message stream.  Every transform is a function from
DataFrame to DataFrame built from Spark SQL expressions, so the same code runs
on a laptop and on a cluster.

Layout:

* ``functions``: column expressions (date and clock parsing, codes, labels, JSON).
* ``sources``: declared schemas, table readers and writers, topic and document stand-ins.
* ``operators``: DataFrame transforms (summaries, requests, messages, search, pages).
* ``ml``: feature assembly, the delay classifier and the delay regression.
* ``plans``: jobs of ``(spark, data_dir)`` that read the tables and run a transform.
* ``streaming``: Structured Streaming readers, scorers and sinks.
"""

__version__ = "0.1.0"
