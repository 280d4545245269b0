"""Operators for preparing language-model training text, and the named jobs that apply them."""
