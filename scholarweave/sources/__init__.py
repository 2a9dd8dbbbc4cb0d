"""I/O for the input tables and for the stores and files that jobs write."""
