"""Detect and redact personally identifiable information (PII) using only built-in Spark expressions.

High-precision patterns match the straightforward cases. High-recall generators propose many more
candidate spans, which may overlap: obfuscated addresses, national phone numbers, card numbers
embedded in other digits, keys and passwords. Boosted trees score each candidate on its format and
context, and a calibrated threshold per PII type selects what to redact.
"""
