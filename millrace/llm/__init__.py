"""Preparing text corpora for language-model training: extraction, filtering,
deduplication, decontamination, redaction, scoring, formatting and tokenising."""
