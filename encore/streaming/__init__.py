"""Structured Streaming: serving listen requests and refreshing the model per epoch."""
