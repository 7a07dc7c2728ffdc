"""Predictive models trained on the listen log and song catalog."""
