"""Refresh tables and track changes when answers are updated after delivery."""
