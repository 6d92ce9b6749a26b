"""Corpus preprocessing for language model training.

The operators filter, deduplicate, decontaminate, pack and shard documents, represented as
DataFrames with an integer ``doc_id`` and a ``text`` column. ``jobs`` applies each operator to a
folder of tables. Nothing else in the library depends on this package.
"""
