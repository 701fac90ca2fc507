"""Shared operator utilities: text batches, corpus counts, row identities and connected components."""
