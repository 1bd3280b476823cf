"""Operators that prepare text, web pages and embeddings as training data.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to the tables of a source folder.  Operators select the
columns they are told to use, so further columns of an input never clash.
"""
