"""Training-data operators: cleaning, deduplication, scoring, mixing and tokenising text corpora."""
