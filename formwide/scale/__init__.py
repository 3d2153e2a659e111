"""Scalability helpers: size-checked broadcasts, skew handling and scratch tables on shared storage."""
