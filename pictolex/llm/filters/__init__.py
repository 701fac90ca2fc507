"""Document and page filters for quality, toxicity, URLs, licenses and benchmark contamination."""
