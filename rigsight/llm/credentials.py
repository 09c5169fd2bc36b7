"""Find secrets in texts, and link the parts of credentials that stand in one paragraph.

Some parts are telling on their own: an assigned password or key, an access key id, a
long hexadecimal run. Others are everyday text until they meet their counterpart: a
user name, an endpoint, a bare random-looking string. Each part is an interval of its
text; the weak ones are joined with the parts of other roles in the same scope (a
paragraph), however far apart, and only those that find a partner are reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of parts in report order, with the role each plays in a credential.
ROLES = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "user": "identifier",
    "endpoint": "endpoint",
    "bare": "secret",
}
#: Kinds that are reported wherever they stand.
STRONG_KINDS = ("assign", "access", "hex")
#: Roles that complete a weak part: a name or an endpoint needs a secret, a bare string something to unlock.
COMPLEMENTS = {"identifier": ("secret",), "endpoint": ("secret",), "secret": ("identifier", "endpoint")}

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
USER = re.compile(
    r"""(?i:\b(?:user(?:_?name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""", re.ASCII
)
USER_WORDS = ("user", "login", "account", "client")
ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|(?i:\b(?:host|endpoint|server))\x20*[:=]\x20*[\w.-]+""", re.ASCII)
ENDPOINT_WORDS = ("://", "host", "endpoint", "server")
#: A run that is long enough for a secret; it must also hold each of the mixed characters.
BARE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIXED = [re.compile(characters) for characters in ("[0-9]", "[A-Z]", "[a-z]")]
SCOPE_END = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int]


def _spans(pattern: re.Pattern, text: str) -> list[Span]:
    return [match.span() for match in pattern.finditer(text)]


def strong_parts(text: str, lowered: str) -> dict[str, list[Span]]:
    """Spans of the parts that are reported wherever they stand."""
    assigned = ASSIGN.finditer(text) if any(word in lowered for word in ASSIGN_WORDS) else ()
    return {
        # the value's length is judged after matching: a short value still uses up its text
        "assign": [match.span() for match in assigned if len(match[1]) >= 12],
        "access": _spans(ACCESS, text) if "AKIA" in text else [],
        "hex": _spans(HEX, text),
    }


def weak_parts(text: str, lowered: str, strong: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans that matter only beside a counterpart, without those that overlap a strong part."""
    weak = {
        "user": _spans(USER, text) if any(word in lowered for word in USER_WORDS) else [],
        "endpoint": _spans(ENDPOINT, text) if any(word in lowered for word in ENDPOINT_WORDS) else [],
    }
    # a bare string needs a partner that is already known
    partnered = strong["access"] or weak["user"] or weak["endpoint"]
    weak["bare"] = [span for span in _spans(BARE, text) if all(kind.search(text, *span) for kind in MIXED)] if partnered else []
    return {
        kind: [span for span in spans if not any(_meets(span, taken) for taken in strong.values())]
        for kind, spans in weak.items()
    }


def _meets(interval: Span, others: list[Span]) -> bool:
    """Whether an interval overlaps one of others, which are in order and don't overlap each other."""
    first = bisect_right(others, interval[0], key=lambda span: span[1])
    return first < len(others) and others[first][0] < interval[1]


def linked_parts(text: str) -> list[tuple[str, int, int]]:
    """Every strong part, and every weak part with a complement in its scope, by start and kind."""
    lowered = text.lower()
    strong = strong_parts(text, lowered)
    weak = weak_parts(text, lowered, strong)
    parts = strong | weak
    found = [(kind, *span) for kind, spans in strong.items() for span in spans]
    if any(weak.values()):
        ends = [0, *(match.end() for match in SCOPE_END.finditer(text)), len(text)]
        for kind, spans in weak.items():
            partners = [parts[other] for other, role in ROLES.items() if role in COMPLEMENTS[ROLES[kind]]]
            for start, end in spans:
                scope = bisect_right(ends, start)
                within = ends[scope - 1], ends[scope]
                if any(_meets(within, spans) for spans in partners):
                    found.append((kind, start, end))
    order = list(ROLES)
    return sorted(found, key=lambda part: (part[1], order.index(part[0])))


def find_credentials(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``parts``, an array of (kind, start, end), of every document.

    Positions count code points, the end is exclusive. Each row stands alone: a null or
    empty text has no parts, repeated rows repeat, an empty table gives an empty result.
    """
    part = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def parts(texts: pa.Array) -> pa.Array:
        found = (linked_parts(text) if text else [] for text in texts.to_pylist())
        return pa.array([[dict(zip(("kind", "start", "end"), x)) for x in row] for row in found], pa.list_(part))

    return docs.select("doc_id", parts("text").alias("parts"))
