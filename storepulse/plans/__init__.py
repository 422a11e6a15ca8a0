"""Whole plans composed from the operators: the scorecard, its roll-ups and history."""
