"""PII detection and redaction using strict rules, plus boosted trees for cases the rules miss."""
