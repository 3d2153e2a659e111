"""Longitudinal analyses that track patients across visits and combine their questionnaires."""
