"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator and works on any DataFrame; ``queries`` applies
them to the tables of a folder.  Nothing outside this package imports it.
"""
