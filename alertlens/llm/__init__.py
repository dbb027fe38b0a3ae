"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``queries`` applies them to a folder of tables.
"""
