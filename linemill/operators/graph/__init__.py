"""Graph algorithms over a DataFrame of distinct bigint ``(src, dst)`` edges without self-loops.

Most algorithms scan the edges several times, so pass a stored or materialized table.
"""
