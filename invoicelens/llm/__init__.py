"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator over DataFrames; ``queries`` applies the operators, with
production settings, to whole tables of a folder.
"""
