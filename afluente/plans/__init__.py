"""End-to-end jobs that chain operators and checkpoint their results so they can be resumed."""
