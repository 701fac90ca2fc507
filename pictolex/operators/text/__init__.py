"""Text operators: plain-text extraction, chunking, summarization and BM25 scoring."""
