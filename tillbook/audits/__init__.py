"""Data quality audits that find errors in an export, trace their source and check assumptions."""
