"""tidewater: event-stream analytics on Spark.

Decode records from topics or files, keep running counts and statistics per
key, detect keys that have gone silent, join a stream to a static table or to
another stream within a time interval, and deliver results to keyed tables,
topics or the console with checkpointed recovery.

Every operator is a ``DataFrame -> DataFrame`` function that works on batch
and streaming input alike (the stateful fold needs a stream), so Spark's
optimizer plans the whole job.
"""

__version__ = "0.1.0"
