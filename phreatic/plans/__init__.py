"""End-to-end jobs that compose operators and define their input and output tables."""
