"""Column expressions: parsing raw strings, payload maps and message envelopes."""
