"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames and, below it, the job that applies the
operator to the tables of a corpus folder (``documents``, ``pages``, ``embeddings``).
"""
