"""Training-data operations over document corpora: duplicate removal,
filtering, scoring, sampling, token counts and web archives.

Nothing else in the library imports this subpackage.
"""
