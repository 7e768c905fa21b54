"""Preparation of training text: mixing, de-duplication, filtering, scoring and token counts."""
