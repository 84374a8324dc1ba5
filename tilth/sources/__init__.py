"""Data sources for readings: an untrusted upload folder and archived tables of past deliveries."""
