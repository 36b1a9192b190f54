"""Operators that prepare web-scale text for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
``documents``, ``pages``, ``labels`` and ``benchmark`` tables of a data folder.
"""
