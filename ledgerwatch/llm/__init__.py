"""Operators that prepare text corpora, embeddings and messages for model training."""
