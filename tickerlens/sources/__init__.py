"""Readers for the landed tables and the result stores."""
