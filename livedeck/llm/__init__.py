"""Operators that prepare text, pages, embeddings and messages for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of tables.
"""
