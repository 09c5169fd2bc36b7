"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents; ``queries`` applies them to
the tables of a folder. A document is a row with a ``doc_id`` and a ``text``; other
columns are ignored unless an operation says otherwise.
"""
