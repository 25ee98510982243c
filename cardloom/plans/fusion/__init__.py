"""Fusion jobs that join transactions to their lookup tables, in each supported layout.

Jobs that write CSV take a ``files`` option: ``parallel`` for unordered part files, ``ordered`` for
part files in transaction feed order, or ``single`` for one file in that order.
"""
