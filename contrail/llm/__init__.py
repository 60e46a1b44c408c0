"""Operators that prepare text collections for language-model training: fingerprints,
deduplication, decontamination, scans, quality scores, tokens, archives and page text."""
