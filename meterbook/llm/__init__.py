"""Training-data operators: deduplication, scoring, filtering, mixing, packing, token files and vector search."""
