"""Operators that turn a document corpus into training data.

Each module holds one operator over DataFrames; :mod:`granary.llm.queries`
applies them to the tables of a corpus folder.
"""
