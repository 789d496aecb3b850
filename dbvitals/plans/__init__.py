"""Analyses of database execution plans captured as text.

Plan text is parsed row by row during the scan. Only the extracted fields are shuffled, including
when deduplicating captures.
"""
