"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. Texts are processed whole; a NULL
text counts as an empty one unless an operator says otherwise. Operators read only the
columns they name, so further columns of any name are harmless.
"""
