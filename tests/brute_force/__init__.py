"""Brute-force Python references for results that SQL cannot express. They share no library code."""
