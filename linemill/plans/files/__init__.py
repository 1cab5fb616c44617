"""File-level reports on the source data, independent of record format."""
