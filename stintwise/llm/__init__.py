"""Preparation of training text for language models: quality and toxicity
scores, near-duplicate and repetition removal, licence, benchmark and URL
screening, fingerprints and tokenisation."""
