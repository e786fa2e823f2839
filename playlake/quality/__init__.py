"""Data quality: validate incoming data before a load and audit the tables afterwards."""
