"""Jobs and reports over the retail, staff, prescribing, parcel and flight tables.

Each public job takes ``(spark, root)`` where ``root`` is the folder holding
the tables, or DataFrames and paths given by the caller, and returns a
DataFrame. SQL constants beside a job state the same result for DuckDB.
"""
