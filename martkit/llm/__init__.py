"""Operators for preparing text corpora for model training, each a Spark job.

Every module holds one operator. None of them is used by the rest of the library.
"""
