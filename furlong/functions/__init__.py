"""Column expressions: guarded parsers for raw scraped text."""
