"""Runnable queries over a folder of tables, and file-to-file jobs.

Each query function takes ``(spark, folder)``, where ``folder`` holds one
``<name>.parquet`` per table, and returns a lazy DataFrame.  The job functions
take input and output paths, write their results and return them read back.
"""
