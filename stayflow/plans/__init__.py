"""End-to-end load jobs: read, validate, transform, write and archive."""
