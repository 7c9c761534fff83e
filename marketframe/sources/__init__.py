"""Readers of the raw tables and stored vendor answers, and table writers."""
