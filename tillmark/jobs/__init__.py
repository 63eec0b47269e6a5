"""End-to-end jobs that validate input, run the operators and write the outputs."""
