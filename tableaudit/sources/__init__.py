"""Readers and writers: per-file decoders for uploaded CSV, JSON and xlsx files, uploads as
Spark tables, and the headed CSV sink."""
