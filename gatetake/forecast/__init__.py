"""Match revenue forecasting and what-if analysis."""
