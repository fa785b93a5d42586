"""Cleaning and selection of text corpora for language-model training."""
