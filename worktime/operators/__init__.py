"""Lazy DataFrame -> DataFrame operators over the canonical activity log."""
