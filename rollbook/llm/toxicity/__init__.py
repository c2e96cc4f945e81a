"""Weakly supervised toxicity scoring: labelling functions (voters), a generative label model and a linear classifier."""
