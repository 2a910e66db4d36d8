"""Readers and writers: stored tables, archived responses, delivered files, published outputs."""
