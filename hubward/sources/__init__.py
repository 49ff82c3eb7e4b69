"""I/O for typed tables, text files, stored results and scratch space."""
