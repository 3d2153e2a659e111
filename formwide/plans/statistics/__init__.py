"""Descriptive statistics, sampling and weighting jobs."""
