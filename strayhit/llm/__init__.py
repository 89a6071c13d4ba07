"""Operators that turn a document corpus into training data for language models.

| Module | Purpose |
| --- | --- |
| `quality`, `urls`, `licenses` | Filter documents by quality, URL and license |
| `near_duplicates`, `substrings`, `winnowing` | Detect duplicate documents and passages |
| `pii` | Detect and redact personal data |
| `bpe`, `packing`, `sharding` | Tokenize, pack sequences and shard the output |

`queries` applies each operator to a directory of tables. The rest of the library does not depend
on this package.
"""
