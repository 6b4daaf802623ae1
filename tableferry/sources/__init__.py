"""Readers for data dictionary exports, table exports, change feeds and live databases."""
