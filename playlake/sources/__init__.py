"""Data sources for the lake: raw JSON deliveries and the typed archive."""
