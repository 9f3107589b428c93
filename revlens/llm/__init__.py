"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents (an integer id and a text) and
returns a DataFrame.  Columns other than those named are ignored, rows without
an id are left out, and a missing text counts as an empty one unless a
function says otherwise.
"""
