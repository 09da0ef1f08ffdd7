"""Text-corpus operators: cleaning, filtering, deduplicating, tokenising and packing documents for model training."""
