"""Pipeline stages and the end-to-end job, composed from operators, sources and storage."""
