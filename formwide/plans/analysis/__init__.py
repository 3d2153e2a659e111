"""Encode, cast and label extracts, keeping category codes stable across deliveries."""
