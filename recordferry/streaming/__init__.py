"""The audit and migration jobs over client records that arrive as a stream."""
