"""Operators that clean, score, deduplicate and pack text for language-model training."""
