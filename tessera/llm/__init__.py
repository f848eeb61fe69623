"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface.  ``jobs`` holds
functions of ``(spark, tables_dir)`` that apply the operators to the corpus
tables and return one result table each.
"""
