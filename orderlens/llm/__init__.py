"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface and a ``run_...(spark, data_dir)``
function that applies it to the ``documents`` (or ``embeddings``) table of a folder.
"""
