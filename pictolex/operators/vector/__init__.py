"""Exact and index-based nearest-neighbour search, with index training and the supporting aggregations."""
