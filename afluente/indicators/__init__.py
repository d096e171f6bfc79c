"""Analytical tables and indicators over the consolidated health-plan datasets."""
