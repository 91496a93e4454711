"""Data quality audits that validate warehouse assumptions and report excluded or unresolved records."""
