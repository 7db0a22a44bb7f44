"""Column expressions for text, JSON, HTML, dates and money."""
