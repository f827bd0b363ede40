"""Feature definition, computation, validation, storage and lookup."""
