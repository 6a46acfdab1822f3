"""Incremental feature tables over streamed view and transaction logs."""

__all__ = []
