"""Preparation of text corpora for language-model training: filters, joins, extraction, encoding."""
