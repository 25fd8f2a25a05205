"""End-to-end jobs over the project tables.

Every job takes ``(spark, tables_dir)``: the session and a folder holding the
input tables as ``<name>.parquet``.  Jobs that need more than one output
return their main table and expose side tables through a ``*_report``
function returning a small result object.
"""
