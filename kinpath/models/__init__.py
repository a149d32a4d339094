"""Predictive models trained on the hierarchy and its history."""
