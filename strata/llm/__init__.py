"""Operators that clean, score and tokenise text corpora for language-model training."""
