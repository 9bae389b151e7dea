"""The raw Data Vault: model definitions, insert-only loads and derived tables."""
