"""Text-corpus operators for preparing language-model training data.

Each module holds one operator: a function of DataFrames with its own general
interface, and a job of (spark, tables_dir) that runs it over a whole table.
Nothing outside this package imports it.
"""
