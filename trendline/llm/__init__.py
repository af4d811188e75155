"""Operators that prepare text corpora for language-model training.

Each module holds one operator over documents (or pages) and states how it treats
nulls, empty texts, repeated rows and empty tables.  :mod:`trendline.llm.queries`
applies every operator to the tables of a folder.
"""
