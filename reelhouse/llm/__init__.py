"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and beside it the job
that applies the operator to the whole ``documents``, ``pages`` or
``embeddings`` table and returns its digest.
"""
