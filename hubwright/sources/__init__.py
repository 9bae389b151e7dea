"""Readers and writers for landing folders, exports, tables and persisted state."""
