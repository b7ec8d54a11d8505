"""Readers: delimited files, JSON documents, whole files, listings, tables and SQL."""
