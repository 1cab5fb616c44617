"""Streaming queries that incrementally update stored tables as files arrive.

Arbitrarily late input is accepted, so there is no watermark to bound a state store. Where state
would grow with the input, it lives in the stored table instead: each micro-batch is partially
aggregated on its own and merged into the table exactly once, regardless of the table's size.

A ``keep_*`` function takes a stream of lines and an output directory, and returns the table once
the query terminates. A ``stream_*`` function runs it on a table from a data directory.
"""
