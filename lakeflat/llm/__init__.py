"""Preparing text corpora for language-model training: cleaning, scoring, tokenising, packing."""
