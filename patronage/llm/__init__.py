"""Training-data operators: tokenizing, deduplication, filtering, packing, extraction and search."""
