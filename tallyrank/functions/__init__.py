"""Column expressions: event time, tokens, CSV fields and text renderings."""
