"""Operators that prepare text, web pages and vectors for training language models.

Every operator takes and returns DataFrames, reads only the columns it is told
to, and leaves other columns alone.  Intermediate tables go to the folder that
the session names in ``spark.checkpoint.dir``.
"""
