"""Streaming jobs that incrementally update tables as records arrive.

Each job streams Parquet tables from a data directory, writes its results and checkpoint under
`output_dir`, and resumes from there on restart. By default it processes all available data and
returns the current result; with `Pace.interval` set, it keeps running.

Records may be months late and none may be dropped, so there are no watermarks. State is stored in
RocksDB or in tables, and never has to fit in memory.
"""
