"""Operators that prepare text collections for training language models.

Each module holds one operator with its own interface; :mod:`urbanstat.llm.queries`
applies them to a folder of Parquet tables.
"""
