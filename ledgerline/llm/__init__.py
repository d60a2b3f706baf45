"""Preparing text corpora for language-model training: filtering, deduplication, packing.

Each module holds one operator as functions from DataFrames to DataFrames; ``queries`` applies
them to the tables of a folder. Documents have ``doc_id`` (integer) and ``text``.
"""
