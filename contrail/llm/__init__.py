"""Operators for preparing text corpora: formatting, tokenizing, scanning and deduplicating."""
