"""Readers: given tables, CSV and text files, topic records, watched rule files."""
