"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface; ``queries`` applies
them to whole tables with production parameters. Operators take a DataFrame of
documents (an id column and a text column, any others are ignored) and never
modify it. A null text counts as an empty one everywhere.
"""
