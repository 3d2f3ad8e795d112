"""Preparing text corpora for language-model training: quality and toxicity
scores, near duplicates, benchmark decontamination, mixing, secrets, personal
data, URL filters, vector search and token files."""
