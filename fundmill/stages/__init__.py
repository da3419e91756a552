"""Batch pipeline stages. Each takes DataFrames and an output folder, and writes committed tables to it."""
