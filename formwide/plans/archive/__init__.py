"""Recover answers to retired questionnaires from archived extract files."""
