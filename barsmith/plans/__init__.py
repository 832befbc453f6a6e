"""Compositions of the operators and the runnable jobs built from them."""
