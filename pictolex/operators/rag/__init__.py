"""Retrieval-augmented generation: retrieval, answer generation, evaluation and tuning."""
