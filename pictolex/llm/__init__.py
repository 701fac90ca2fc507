"""Prepare a text corpus for training a language model: filter, deduplicate, score, tokenize and pack it.

Operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name. Unless documented
otherwise, null text is treated as empty, ids may be null or duplicated, and empty input produces an empty result.
"""
