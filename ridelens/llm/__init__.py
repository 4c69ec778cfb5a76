"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface, and the ready-made
query that applies it to the ``documents`` or ``pages`` table of a folder.
"""
