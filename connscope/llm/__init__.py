"""Operators for preparing language-model training text, and their queries.

Each module holds one operator on DataFrames; ``queries`` applies them to the
``documents``, ``pages`` and ``embeddings`` tables of a folder.
"""
