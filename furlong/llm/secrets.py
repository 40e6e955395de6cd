"""Finding and masking credentials in texts.

Rules are regular expressions. Running all of them over every text is slow, so
a batch of texts first gets an inverted index from trigram to texts. Every rule
is turned into a Boolean query over the trigrams that any match must hold; the
index answers it by uniting and intersecting postings, and only the texts that
remain are searched. A rule without mandatory trigrams searches every text.

The index folds A-Z only. Where a rule ignores case beyond ASCII, letters with
further variants (an s may be a long s) are left out of its query.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.batches import text_slices
from furlong.session import ship_package

#: Alternatives that a run of literals may have before it becomes a query of its own.
MOST_STRINGS = 16


@dataclass(frozen=True)
class Rule:
    """``pattern``'s matches count if ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


#: Assigned passwords and keys, cloud access keys, and long hexadecimal strings. A match of the
#: last one is a whole run of digits, so asking for 16 in the pattern finds the same runs sooner.
BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

#: Credentials that their issuers give a fixed, documented form.
TOKEN_RULES = (
    Rule("temporary_access", r"\b(?:ASIA|ABIA|ACCA)[A-Z0-9]{16}\b"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("github_fine", r"\bgithub_pat_[A-Za-z0-9_]{82}"),
    Rule("gitlab", r"\bglpat-[A-Za-z0-9_-]{20,}"),
    Rule("slack", r"\bxox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("slack_hook", r"https://hooks\.slack\.com/services/([A-Za-z0-9]+/[A-Za-z0-9]+/[A-Za-z0-9]+)", 1),
    Rule("google_api", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("google_client", r"\bGOCSPX-[A-Za-z0-9_-]{28}"),
    Rule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("square", r"\bsq0(?:atp|csp)-[A-Za-z0-9_-]{22,}"),
    Rule("shopify", r"\bshp(?:at|ca|pa|ss)_[A-Fa-f0-9]{32}"),
    Rule("sendgrid", r"\bSG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    Rule("mailgun", r"\bkey-[a-f0-9]{32}\b"),
    Rule("mailchimp", r"\b[a-f0-9]{32}-us[0-9]{1,2}\b"),
    Rule("npm", r"\bnpm_[A-Za-z0-9]{36}"),
    Rule("pypi", r"\bpypi-AgE[A-Za-z0-9_-]{50,}"),
    Rule("docker", r"\bdckr_pat_[A-Za-z0-9_-]{27}"),
    Rule("digitalocean", r"\bdo[opr]_v1_[a-f0-9]{64}"),
    Rule("databricks", r"\bdapi[a-f0-9]{32}\b"),
    Rule("azure_storage", r"(?i:AccountKey)=([A-Za-z0-9+/]{86}==)", 1),
    Rule("telegram", r"\b[0-9]{8,10}:AA[A-Za-z0-9_-]{33}"),
    Rule("huggingface", r"\bhf_[A-Za-z]{34}"),
    Rule("json_web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----([^-]{32,})", 1),
    Rule("url_password", r"\b(?ai:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s:/@]+:([^\s:/@]+)@", 1),
)
RULES = BASE_RULES + TOKEN_RULES

SPANS = "spans array<struct<kind:string,start:int,end:int,value_start:int,value_end:int>>"

# A query is True (any text), a trigram, or a tuple ("and" | "or", queries).


def _both(a, b):
    return b if a is True else a if b is True else ("and", (a, b))


def _holds(strings: set[str]):
    """The query that texts with at least one of the strings pass."""
    folded = {s.encode().lower() for s in strings}
    if min(map(len, folded), default=0) < 3:
        return True
    each = [("and", tuple(sorted({s[i:i + 3] for i in range(len(s) - 2)}))) for s in sorted(folded)]
    return ("or", tuple(each))


def _folds(letter: int, flags: int) -> bool:
    """Whether folding A-Z covers all that a letter of the pattern may match."""
    return not flags & re.IGNORECASE or (letter < 128 and (flags & re.ASCII or chr(letter).lower() not in "iks"))


def _strings_or_query(code, value, flags):
    """The strings a parsed item stands for, if they are few, else what its matches must hold."""
    if code is op.LITERAL:
        return ({chr(value)} if _folds(value, flags) else None), True
    if code is op.IN and len(value) <= 8 and all(c is op.LITERAL and _folds(v, flags) for c, v in value):
        return {chr(v) for _, v in value}, True
    if code is op.SUBPATTERN:
        return _sequence(value[-1], (flags | value[1]) & ~value[2])
    if code is op.BRANCH:
        parts = [_sequence(p, flags) for p in value[1]]
        if all(s is not None for s, _ in parts) and sum(len(s) for s, _ in parts) <= MOST_STRINGS:
            return set().union(*(s for s, _ in parts)), True
        queries = [q if s is None else _holds(s) for s, q in parts]
        return None, True if any(q is True for q in queries) else ("or", tuple(queries))
    if code in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, item = value
        strings, query = _sequence(item, flags)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, True
        if (least, most) == (1, 1):
            return strings, query
        return None, True if not least else query if strings is None else _holds(strings)
    return (({""}, True) if code is op.AT else (None, True))


def _sequence(items, flags):
    """Strings that a sequence of parsed items stands for exactly, or None and a query."""
    run, query, exact = {""}, True, True
    for code, value in items:
        strings, held = _strings_or_query(code, value, flags)
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        exact, query = False, _both(_both(query, _holds(run)), held)
        run = strings or {""}
    return (run, True) if exact else (None, _both(query, _holds(run)))


def trigram_query(pattern: str):
    """What the trigrams of a text must fulfil for ``pattern`` to match it; True if anything may."""
    parsed = _parser.parse(pattern)
    strings, query = _sequence(parsed, parsed.state.flags)
    return query if strings is None else _holds(strings)


def _trigrams(query) -> set[bytes]:
    if query is True:
        return set()
    return {query} if isinstance(query, bytes) else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """Postings of the trigrams that the queries ask for, over one batch of texts."""

    def __init__(self, wanted: Iterable[bytes]):
        self.wanted = sorted(wanted)
        self.number = np.zeros(1 << 24, np.uint8 if len(self.wanted) < 255 else np.uint16)
        for i, t in enumerate(self.wanted, 1):
            self.number[t[0] << 16 | t[1] << 8 | t[2]] = i

    def add(self, texts: list[bytes]) -> None:
        joined = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0", np.uint8).astype(np.uint32)
        code = joined[:-2] << np.uint32(16) | joined[1:-1] << np.uint32(8) | joined[2:]
        found = self.number[code]
        at = np.flatnonzero(found)
        ends = np.cumsum([len(t) + 2 for t in texts])
        rows, found = np.searchsorted(ends, at, "right"), found[at]
        self.size = len(texts)
        pairs = np.unique(found.astype(np.int64) * self.size + rows)
        ends = np.searchsorted(pairs, np.arange(1, len(self.wanted) + 2) * self.size)
        self.postings = {t: pairs[ends[i]:ends[i + 1]] % self.size for i, t in enumerate(self.wanted)}

    def search(self, query) -> np.ndarray:
        if query is True:
            return np.arange(self.size)
        if isinstance(query, bytes):
            return self.postings[query]
        merge = np.intersect1d if query[0] == "and" else np.union1d
        found = self.search(query[1][0])
        for part in query[1][1:]:
            found = merge(found, self.search(part))
        return found


def scan_texts(texts: list[bytes], rules: tuple[Rule, ...], queries: list, index: TrigramIndex) -> list[list[tuple]]:
    """All spans of every text, by start and then by the rules' order."""
    index.add(texts)
    spans: list[list[tuple]] = [[] for _ in texts]
    decoded: dict[int, str] = {}
    for rule, query in zip(rules, queries, strict=True):
        find = re.compile(rule.pattern).finditer
        for row in index.search(query).tolist():
            if row not in decoded:
                decoded[row] = texts[row].decode()
            for m in find(decoded[row]):
                start, end = m.span(rule.group)
                if end - start >= rule.shortest:
                    spans[row].append((rule.kind, *m.span(), start, end))
    return [sorted(s, key=lambda x: x[1]) for s in spans]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``; a text without secrets has no spans.

    Positions are code points, ends exclusive; ``value_start`` and ``value_end``
    frame the secret itself within its match. Spans of different rules may overlap.
    A null text counts as empty. Only doc_id and text are read.
    """
    ship_package(docs.sparkSession)
    queries = [trigram_query(r.pattern) for r in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(set().union(*map(_trigrams, queries)))
        names = ("kind", "start", "end", "value_start", "value_end")
        kind = pa.list_(pa.struct([(n, pa.string() if n == "kind" else pa.int32()) for n in names]))
        for batch in batches:
            for part, texts in text_slices(batch):
                found = scan_texts(texts, rules, queries, index)
                spans = [[dict(zip(names, s, strict=True)) for s in row] for row in found]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {doc_id}, {SPANS}")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret value in ``text`` replaced by ``mask``.

    All rows and columns stay; ``n_chars``, if there, follows the new text.
    Values that overlap are masked as one. Null texts stay null.
    """
    ship_package(docs.sparkSession)
    queries = [trigram_query(r.pattern) for r in rules]
    schema = docs.schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(set().union(*map(_trigrams, queries)))
        for batch in batches:
            for part, texts in text_slices(batch):
                found = scan_texts(texts, rules, queries, index)
                column = part.column("text").to_pylist()
                for row, spans in enumerate(found):
                    if spans:
                        column[row] = masked(column[row], [s[3:] for s in spans], mask)
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(column, part.schema.field(at).type))

    out = docs.mapInArrow(scan, schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars")).cast(schema["n_chars"].dataType))
    return out


def masked(text: str, values: list[tuple[int, int]], mask: str) -> str:
    out, done = [], 0
    for start, end in sorted(values):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])
