"""Operators that prepare text for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame that
keeps its full output (texts, spans, segments). :mod:`basketcpi.llm.queries`
applies them to the tables of a folder and returns compact, comparable columns.
Nothing outside this package imports it.
"""
