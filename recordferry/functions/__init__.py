"""Column rules. Each takes and returns ``Column`` objects and runs in the JVM,
except the password hash, which needs a bcrypt implementation."""
