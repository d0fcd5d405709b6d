"""Readers for exports and feeds, and storage for output tables."""
