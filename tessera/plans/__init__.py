"""Runnable jobs: each reads the tables under a folder and returns its result.

Every job here has the signature ``job(spark, root, **params)`` where ``root``
holds one ``<table>.parquet`` per input table.
"""
