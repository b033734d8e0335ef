"""Corpus preparation for language-model training: token counts, deduplication, filtering, fingerprints and mixing."""
