"""End-to-end jobs. Each reads its input, chains operators and writes the results."""
