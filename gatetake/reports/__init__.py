"""Match revenue and the reports derived from it."""
