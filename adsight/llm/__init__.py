"""Preparing text corpora for language-model training: filtering, deduplication, mixing,
tokenising and packing documents, and searching their embeddings.

Each module holds one operation from DataFrames to DataFrames; ``jobs`` applies them to the
tables of a data folder.
"""
