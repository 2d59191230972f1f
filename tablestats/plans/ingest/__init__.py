"""Ingestion of source text files and workbooks."""
