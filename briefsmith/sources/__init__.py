"""Readers and writers: input tables, raw review files, corpora, documents and stored results."""
