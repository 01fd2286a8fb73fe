"""Toxicity scoring with a weighted lexicon."""
