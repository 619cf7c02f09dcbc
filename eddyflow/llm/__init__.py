"""Training-corpus operators: deduplication, filtering, mixing, formatting and packing."""
