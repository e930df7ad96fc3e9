"""Readers for delimited text, JSON Lines and the dated directories these files arrive in.

Files are first read as *lines* (a DataFrame with a ``line`` column), then parsed into typed rows.
The parsing step also works on tables and streams of line records.
"""
