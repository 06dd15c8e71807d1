"""Readers for input tables and CSV folders, and writers for results and incrementally maintained tables."""
