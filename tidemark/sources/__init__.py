"""Readers: landing files, typed tables and CSV/JSON exports."""
