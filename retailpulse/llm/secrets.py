"""Secret scanning: assignments, access identifiers and hexadecimal keys, and linked parts.

Three patterns are strong enough to report alone.  Other strings (a user name given as
``user=...``, a lone 40-character base-64 word, the address of a service) are weak
candidates: each is common in harmless text, but together they are a usable credential.
They are found by an interval join inside each document: every weak part opens a scope of
``reach`` characters on both sides, and it is reported only if parts of other roles reach
into it.
"""

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# (kind, pattern, least length of the last group); kinds in the order in which ties are listed.
STRONG = (
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 6),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
# A text without any of these (in lower case) has no match of the first pattern.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
USER_WORDS = ("user", "login", "account", "client_id")
WEAK = (
    ("user", re.compile(r"""\b(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]{3,}""",
                        re.IGNORECASE | re.ASCII)),
    ("key", re.compile(r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[0-9A-Z+/]*[a-z])(?=[0-9a-z+/]*[A-Z])"
                       r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")),
    ("endpoint", re.compile(r"\b(?:jdbc:[a-z]+|https?|s3a?|ssh|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)"
                            r"://[^\s\"'<>]{4,}")),
)
# What each kind contributes to a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret",
         "user": "identifier", "key": "secret", "endpoint": "endpoint"}
_ORDER = {kind: i for i, kind in enumerate(ROLES)}

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """(start, end, kind) of the matches that count alone, kind by kind."""
    found = []
    lower, longest = text.lower(), _longest_word(text)
    for kind, pattern, least in STRONG:
        if longest < least or kind == "assign" and not any(w in lower for w in ASSIGN_WORDS):
            continue
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if len(m[1]) >= least]
    return found


def _longest_word(text: str) -> int:
    return max(map(len, text.split()), default=0)


def linked_spans(text: str, strong: list[Span], reach: int) -> list[Span]:
    """Weak parts with complementary parts within ``reach`` characters.

    An endpoint alone beside a strong secret is linked; so is an identifier beside a
    secret, and a secret beside an identifier.  Beside a weak secret an endpoint needs an
    identifier too.  Two endpoints are not linked.
    """
    lower, longest = text.lower(), _longest_word(text)
    possible = {"user": any(w in lower for w in USER_WORDS), "key": longest >= 40, "endpoint": "://" in text}
    weak = [(m.start(), m.end(), kind) for kind, pattern in WEAK if possible[kind] for m in pattern.finditer(text)]
    if not weak:
        return []
    # A part may lie in a longer strong match; that is one finding, not two parts.
    taken = _by_start(strong)
    weak = [w for w in weak if not _within(w, taken, -1)]
    secrets, identifiers = (_by_start([s for s in weak + strong if ROLES[s[2]] == role]) for role in ("secret", "identifier"))
    strong_secrets = _by_start([s for s in strong if ROLES[s[2]] == "secret"])

    def linked(span: Span) -> bool:
        role = ROLES[span[2]]
        if role == "endpoint" and _within(span, strong_secrets, reach):
            return True
        return (role == "secret" or _within(span, secrets, reach)) and (role == "identifier" or _within(span, identifiers, reach))

    return [w for w in weak if linked(w)]


def _by_start(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts in order, and the last end of all spans up to each."""
    spans = sorted(spans)
    return [s[0] for s in spans], list(accumulate((s[1] for s in spans), max))


def _within(span: Span, others: tuple[list[int], list[int]], distance: int) -> bool:
    """Whether at most ``distance`` characters lie between span and one of others (-1: they overlap)."""
    starts, ends = others
    at = bisect_right(starts, span[1] + distance)
    return at > 0 and ends[at - 1] >= span[0] - distance


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], _ORDER[s[2]])))


def scan_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every document.

    ``spans`` lists ``kind:start:end`` in code points (end exclusive) by start, of strong
    matches and linked weak parts; ``base_sha256`` is the digest of the strong ones.  A
    null text counts as empty.  Repeated rows are scanned each; columns other than
    ``doc_id`` and ``text`` are not read.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text or ""
                strong = strong_spans(text)
                kinds = [kind for _, _, kind in strong]
                rows.append((*(kinds.count(kind) for kind, _, _ in STRONG),
                             hashlib.sha256(_listed(strong).encode()).hexdigest(),
                             _listed(strong + linked_spans(text, strong, reach))))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return scan_secrets(spark.read.parquet(f"{root}/documents.parquet"))
