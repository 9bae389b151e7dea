"""Turn dated file drops from several business systems into an auditable raw Data Vault."""

__version__ = "0.1.0"
