"""Readers: stored tables, saved API pages, export lines and raw files."""
