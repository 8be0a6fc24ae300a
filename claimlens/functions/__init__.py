"""Column expressions: conforming raw text and deriving claim features."""
