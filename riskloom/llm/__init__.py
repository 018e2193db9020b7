"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or embeddings). Operators take and
return DataFrames; ``queries`` applies them to a folder of stored tables.
"""
