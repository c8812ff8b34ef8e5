"""Structured Streaming forms of the controls: capture gate, landing, reconciliation and claim guard."""
