"""Predefined jobs and reports over a dataset folder, each a function taking ``(spark, data_dir)``.

A dataset folder holds one Parquet table per name, as described in the README. It is treated as
read-only: plans that write data use a private workspace and return the results read back from it.
"""
