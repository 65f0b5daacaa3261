"""Column expressions: text rewriting, HTML stripping, JSON, conversions, calendar, fingerprints."""
