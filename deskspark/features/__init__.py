"""Encoders that are fitted on training rows and turn cases into model input."""
