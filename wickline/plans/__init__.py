"""End-to-end batch jobs. Each takes its inputs as DataFrames and writes under an output directory.

A job writes only to its own subdirectories and files, and is safe to rerun after an interruption.
"""
