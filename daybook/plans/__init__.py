"""End-to-end jobs that compose operators to build sink rows, stages and tables from a field list."""
