"""Batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs that
accept an ``out_dir`` also write the result there, along with any related reports and models; see
``OutputStore``.
"""
