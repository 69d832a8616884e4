"""Brute-force Python reference implementations of the rules, sharing no code with the library.

They match one term at a time and sort full patient histories. The Spark results must equal their output.
"""
