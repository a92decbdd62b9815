"""Operators that prepare text and embedding corpora for language-model training.

Every operator takes and returns DataFrames. ``queries`` runs each of them on
the tables of one folder.
"""
