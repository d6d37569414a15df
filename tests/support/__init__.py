"""Test inputs, and plain single-machine versions of the jobs to compare with."""
