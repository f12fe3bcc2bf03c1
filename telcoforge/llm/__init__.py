"""Preparation of language-model training text: one module per operation."""
