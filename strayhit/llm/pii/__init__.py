"""Detect and redact personally identifiable information (PII).

Strict rules match standard formats of email addresses, IP addresses, card numbers and phone
numbers. Looser patterns generate additional, possibly overlapping candidates, which boosted trees
score using format and context features. Candidates whose calibrated probability meets the threshold
for their PII kind are also redacted.
"""

from strayhit.llm.pii.detector import PiiDetector
from strayhit.llm.pii.examples import synthetic_examples
from strayhit.llm.pii.redaction import find_pii, redact_pii
from strayhit.llm.pii.spans import BASE_KINDS, KINDS

__all__ = [
    "BASE_KINDS",
    "KINDS",
    "PiiDetector",
    "find_pii",
    "redact_pii",
    "synthetic_examples",
]
