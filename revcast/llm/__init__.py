"""Preparation of training text: duplicate removal, filtering, mixing and tokenising as Spark jobs.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the jobs over a folder of tables.
Operators select the columns that they read, so further columns of any name do no harm.
"""
