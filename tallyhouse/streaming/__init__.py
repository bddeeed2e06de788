"""The warehouse's Structured Streaming jobs.

Source rows can arrive weeks late and must not be dropped, which rules out watermarks. State
therefore grows with the data and is kept on disk: in Spark's state store where a built-in operator
supports it, and otherwise in tables that each micro-batch only appends to and reads by bucket.

Each job is a class whose ``writers`` method accepts any streaming DataFrames and returns unstarted
writers, which can be started with any trigger. The ``stream_*`` functions run the jobs over the
unprocessed files in an input directory.
"""
