"""Readers for readings, route files, stored line slot files and the message log."""
