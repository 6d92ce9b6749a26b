"""Fitted models. Training runs on Spark; the driver collects only bounded-size parameters."""
