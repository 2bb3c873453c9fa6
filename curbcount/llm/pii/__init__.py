"""PII detection and redaction using pattern matching and boosted trees."""
