"""Preparation of text corpora for language-model training: duplicates, overlap
with test sets, languages, tokens and language-model scores of documents.

Operators take and return DataFrames.  Those that need a table more than once
write it to the session's shared checkpoint folder.
"""
