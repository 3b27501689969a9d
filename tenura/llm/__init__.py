"""LLM training data preparation: scoring, deduplication, decontamination, formatting and mixing."""
