"""Reusable DataFrame operators that stay parallel even when keys are heavily skewed."""
