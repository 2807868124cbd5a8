"""Preparation of language-model training data: text, vectors and token files.

Each module is one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a data folder.
"""
