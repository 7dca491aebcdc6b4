"""Readers for exports, change logs, listings and catalog tables."""
