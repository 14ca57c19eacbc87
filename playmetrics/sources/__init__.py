"""Readers: CSV uploads aligned by header name, file listings and headers."""
