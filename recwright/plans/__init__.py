"""End-to-end jobs.  Each job function takes a session and the folder that holds
the input tables as ``<name>.parquet`` and returns its result DataFrame."""
