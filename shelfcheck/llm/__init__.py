"""Operators that prepare text for training language models.

Each module holds one operator over ordinary DataFrames; ``queries`` applies
them to the tables of a folder.
"""
