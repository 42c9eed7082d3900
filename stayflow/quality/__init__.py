"""Data quality audits of delivered rows, rejected rows, and bad data that passed validation."""
