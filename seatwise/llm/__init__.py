"""Operators that clean, search, score and mix text corpora for model training."""
