"""Models trained on station history: forecasting, risk prediction, usage clustering and unmet demand estimation."""
