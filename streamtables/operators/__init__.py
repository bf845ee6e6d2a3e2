"""Skew-resistant DataFrame operators for keyed rows. Hot keys are always split across tasks."""
