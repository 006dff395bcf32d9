"""Preparing text corpora for training: de-duplication, language and quality
filters, pseudonyms, tokenising, packing and web archives, as Spark jobs."""
