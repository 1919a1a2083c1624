"""Readers and decoders of the input tables, topics and change feed."""
