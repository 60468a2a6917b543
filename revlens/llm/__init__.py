"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
messages; ``jobs`` applies them to a folder of Parquet tables.
"""
