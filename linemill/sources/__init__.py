"""Readers and writers: text lines, record layouts, delimited files and updatable tables."""
