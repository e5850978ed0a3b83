"""Preparing listening-related web text and vectors for language-model training."""
