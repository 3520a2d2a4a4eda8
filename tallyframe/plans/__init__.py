"""The analytic queries, one module per subject.

Each query is a pure function from input DataFrames to a result DataFrame.
Functions ending in ``_query`` take ``(spark, root)`` and read the tables at
``<root>/<table>.parquet``; functions starting with ``write_`` are the jobs that
take input and output locations and write the result.
"""
