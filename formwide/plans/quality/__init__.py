"""Data quality reports for the data manager, covering data that an extract would drop, overwrite or misrepresent."""
