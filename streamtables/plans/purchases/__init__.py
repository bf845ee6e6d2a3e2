"""Enrich purchases with buyer profiles and derive buyer metrics from the purchase log."""
