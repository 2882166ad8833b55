"""Named jobs: each reads the raw tables from a folder and returns one result DataFrame.

Every job function takes ``(spark, base_dir)`` where ``base_dir`` holds the input Parquet tables.
"""
