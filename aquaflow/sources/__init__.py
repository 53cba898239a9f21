"""Readers of the raw tables and the loaders that clean them."""
