"""Preparing text, pages and vectors for language-model training at corpus scale."""
