"""Preparation of text corpora for language-model training.

Each module holds one operator on tables of documents, web pages or chat
turns; ``queries`` applies them to the tables of a data folder. Nothing else
in the library depends on this package.
"""
