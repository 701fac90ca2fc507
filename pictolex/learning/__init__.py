"""Distributed training of models that improve retrieval, using labelled or synthetic pairs."""
