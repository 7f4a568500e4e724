"""Output sinks: tables, the key/value store and standard output."""
