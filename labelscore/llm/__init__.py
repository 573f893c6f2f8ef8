"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` holds the thin jobs
that apply an operator to a folder's tables.  Nothing else in ``labelscore``
imports this subpackage.
"""
