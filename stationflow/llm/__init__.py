"""Operators that prepare text and embeddings as language-model training data."""
