"""Readers at the edge of the pipelines: tables, text files, topics and folders."""
