"""Brute-force reference implementations of queries that are hard to express in SQL.

Each function named after a query takes `Tables` and produces the expected rows as tuples. The
models share no code with the library and favor obvious correctness over performance.
"""
