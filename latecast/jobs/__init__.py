"""Jobs run by the CLI, parameterized by input and output locations."""
