"""Feature definitions, fitted feature state and persisted feature tables."""
