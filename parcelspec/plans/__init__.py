"""Job entry points that connect business rules to source tables and persisted outputs.

Every job takes a session and a `source` (a directory of Parquet tables, or `Tables`) and returns a
DataFrame. Jobs that write data also take an `output` directory; without one they perform a dry run
that writes to the session's scratch space.
"""
