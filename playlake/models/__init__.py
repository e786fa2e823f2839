"""Models trained on the event log. Training data and per-item parameters stay distributed."""
