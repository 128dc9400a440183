"""Preparing text corpora for model training: duplicate removal, scoring, mixing, packing
and storage of documents and embeddings.

Each module holds one operator over DataFrames with its own parameters; ``queries`` holds
the ready-made jobs over a folder of tables.
"""
