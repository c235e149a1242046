"""Readers and writers at the edges of the pipeline: tables, files, JDBC and HTTP."""
