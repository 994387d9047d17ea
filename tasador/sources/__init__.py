"""Readers and writers: stored tables, JSON documents and delimited files."""
