"""Corpus preparation for language-model training: cleaning, de-duplication,
decontamination, scanning, tokenization and sharding of text tables."""
