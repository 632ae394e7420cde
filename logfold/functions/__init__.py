"""Column-level building blocks: log parsing, tokens, RSVP decoding, time."""
