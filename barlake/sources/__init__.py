"""Readers of the landing tables and the lake, and the lake writers."""
