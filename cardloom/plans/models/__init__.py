"""Models trained on enriched transactions."""
