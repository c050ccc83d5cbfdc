"""Preparation of text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies them
to the standard corpus tables. All operators take and return DataFrames.
"""
