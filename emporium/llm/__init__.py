"""Preparation of text, page and vector corpora for training language models."""
