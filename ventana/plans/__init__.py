"""Jobs: each reads the tables of one folder and runs operators end to end.

A job takes ``(spark, tables_dir)`` and returns the result ``DataFrame`` (lazy,
except where the job must write state first).
"""
