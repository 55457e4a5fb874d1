"""Operators for preparing language-model training corpora on Spark.

Each module holds one operator with a general interface; ``jobs`` applies them
to the ``documents`` and ``embeddings`` tables of a folder.
"""
