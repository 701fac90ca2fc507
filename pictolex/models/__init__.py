"""Pluggable models: encoders, answer generators and baseline implementations that need no weights."""
