"""Toxic span tagging with a conditional random field."""
