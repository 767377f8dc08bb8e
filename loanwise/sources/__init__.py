"""Readers and writers: lending tables, the score store and model bundles."""
