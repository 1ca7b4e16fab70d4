"""Readers and writers: raw text layouts, CSV outputs and published tables."""
