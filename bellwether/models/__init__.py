"""Statistics and models learned from the price history."""
