"""Column expressions: payload decoding, event rules, UTC time and text."""
