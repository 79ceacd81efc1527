"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write data also accept an `output` directory. If it is omitted, they write to scratch
storage, which lasts until the process exits.
"""
