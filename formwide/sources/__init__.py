"""Read and write the study's tables and files."""
