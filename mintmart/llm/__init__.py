"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer `doc_id` and a `text` column unless documented otherwise.
Nothing else in Mintmart depends on this package.
"""
