"""Preparing text corpora for language-model training: filtering, deduplication, packing and encoding.

Each module holds one operator that takes DataFrames and returns DataFrames.
``jobs`` applies the operators to a folder of tables.
"""
