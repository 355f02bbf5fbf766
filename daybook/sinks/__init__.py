"""Data sinks. A sink never overwrites or deletes a file that it did not write."""
