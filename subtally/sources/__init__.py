"""Readers and writers: declared input schemas and the stored output tables."""
