"""Brute-force Python reference implementations of jobs that are hard to express in SQL.

Each takes the tables as lists of dicts and returns the expected rows. They share no code with
the library.
"""
