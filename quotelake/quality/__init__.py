"""Data quality audits and reconciliations that detect missing, duplicate or corrupt data."""
