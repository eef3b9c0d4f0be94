"""End-to-end reports and jobs.

Each public ``*_report``-style function takes a SparkSession and the root folder
holding the Parquet tables, reads what it needs and returns a lazy DataFrame.
The DataFrame-level functions they are built from are exported alongside.
"""
