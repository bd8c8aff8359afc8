"""Query plans: each function maps input DataFrames to a result DataFrame.

Each module also offers ``run_<query>(spark, root, ...)`` functions that read the raw
tables under ``root`` with their declared schemas and return the lazy result.
"""
