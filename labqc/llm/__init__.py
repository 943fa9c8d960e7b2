"""Preparation of language-model training data: de-duplication, filters, tokens and packing.

Each module holds one operator as functions of DataFrames; `queries` applies them to the
stored tables of a folder.
"""
