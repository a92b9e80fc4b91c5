"""Operators that turn raw documents, conversations and embeddings into language-model training data."""
