"""End-to-end jobs. Each takes tables and an output folder, and returns its main result."""
