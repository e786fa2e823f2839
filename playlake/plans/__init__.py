"""Transformations and jobs that build and maintain the star schema."""
