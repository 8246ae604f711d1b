"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame; the
``*_query`` functions apply one operator to a whole ``documents`` table.
"""
