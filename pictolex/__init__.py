"""Multimodal retrieval on Spark: image and page ingestion, vector collections, search and question answering."""

__version__ = "0.1.0"
