"""End-to-end batch jobs that chain operators and, where applicable, write output tables."""
