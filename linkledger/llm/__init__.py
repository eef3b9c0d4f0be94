"""Operators that prepare text corpora for training language models.

Each module holds one operator: functions on DataFrames with parameters, and a
``*_report(spark, root)`` wrapper that applies it to a whole table under
``root``. Functions that run in Python workers import this package there, so
ship it with ``--py-files`` when it is not installed on the executors.
"""
