"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that run a job use a new working directory and a fixed clock, so they are reproducible and
do not modify existing data. To run a job against a real data lake, use `airshed.jobs`,
`airshed.streaming` or the CLI. Queries that need the catalog create an `airshed_*` database, so run
them with the default in-memory catalog.
"""
