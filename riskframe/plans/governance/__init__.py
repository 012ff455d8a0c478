"""Run history, promotion gates and registered model versions."""
