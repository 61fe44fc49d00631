"""Preparing text corpora for language-model training, as Spark jobs.

Operators take and return DataFrames with a document id and its text; the
jobs in ``queries`` apply them to a whole ``documents`` table.
"""
