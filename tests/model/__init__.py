"""Slow, pure-Python reference implementations of every plan, sharing no code with the library.

Each function takes the tables as lists of named tuples and returns the expected rows as tuples.
"""
