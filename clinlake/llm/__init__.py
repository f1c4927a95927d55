"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the query that applies it to the stored
``documents`` table. Operators take and return DataFrames; input columns they
do not name are ignored by reports and passed through by filters.
"""
