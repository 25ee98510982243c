"""Generic, skew-tolerant DataFrame operators with no payment-specific logic."""
