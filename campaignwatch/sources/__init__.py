"""Readers, feed contracts and writers."""
