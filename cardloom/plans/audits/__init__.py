"""Audits of source data quality and the effects of each fusion policy."""
