"""Preparation of text corpora for language-model training.

Each module holds one operator: functions over DataFrames with their own
parameters, and a job ``(spark, tables_dir)`` that runs it over the stored
tables.  Nothing else in the library depends on this package.
"""
