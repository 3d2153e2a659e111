"""Export extracts and their scripts to files."""
