"""Batch jobs. Each one takes input DataFrames and output paths, and writes its results."""
