"""Gradient-boosted models for blade severity and power output, with tuning and diagnostics."""
