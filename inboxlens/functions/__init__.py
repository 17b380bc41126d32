"""Column -> Column expressions: text cleaning, structural features, address parsing."""
