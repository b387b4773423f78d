"""Readers and parsers for landed files, JSON text, LIBSVM text and tables."""
