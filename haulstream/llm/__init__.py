"""Operators that prepare text corpora: extraction, scoring, fingerprints, joins, decontamination, encoding."""
