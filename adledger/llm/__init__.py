"""Preparing text for language-model training: deduplication, filtering and tokenisation."""
