"""Corpus preparation for language-model training: de-duplication, filtering, redaction, packing."""
