"""Preparing text corpora for language-model training, as Spark jobs over a table of documents.

Every operator takes DataFrames with a ``doc_id`` and a ``text`` column, selects the columns it
needs (other columns may have any name) and returns a DataFrame. ``queries`` applies each
operator with production settings to the tables of a folder.
"""
