"""Secrets in texts: known forms by pattern, others by the entropy of their characters.

Three patterns find assigned credentials, cloud access keys and long hex strings.
Other strings that could be keys are read through a sliding window, whose Shannon
entropy follows from character counts updated at each step. What counts as high
depends on the characters in the window: hex digits can't reach what letters and
digits together can. Strings that look random but are public, such as UUIDs, are
on an allow list.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cobuy.llm.words import map_text_slices, texts_of

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Cheap tests that a text must pass before a pattern above can match.
HINTS = {"assign": r"(?i)(passw|secret|token|api_?key)", "access": "AKIA", "hex": "[0-9a-f]{24}", "entropy": "[A-Za-z0-9+/_=-]{20}"}
_NAME = "(?:[A-Z]?[a-z]+|[A-Z]+|v[0-9]{1,3})"
#: Public strings that look random: UUIDs, dates with times, file names or paths made of words, names of joined words, and examples.
ALLOWED = [r"[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}", r"\d{4}-\d\d-\d\d([T_-]\d\d(-?\d\d)*Z?)?", rf"({_NAME}[/_-]+)+{_NAME}\d{{0,4}}",
           r"([A-Z]?[a-z]{2,})([A-Z][a-z]{2,})+\d{0,4}", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", r"[A-Za-z0-9]*(example|EXAMPLE)[A-Za-z0-9]*"]
WINDOW = 20
#: Least entropy in bits a character, by the window's characters.
LIMITS = {"hex": 3.0, "one case": 3.5, "mixed": 3.7, "letters": 3.7}  # letters: of both cases, without digits
PLACEHOLDER = "<secret>"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def entropy_runs(text: str, window: int = WINDOW) -> list[tuple[int, int]]:
    """Parts of ``text`` covered by windows whose entropy is high for their characters; digits or letters of one case alone never count."""
    logs = [0.0, *(n * math.log2(n) for n in range(1, window + 2))]
    classes = ["digit" if c.isdigit() else "hex" if c in "abcdefABCDEF" else "lower" if c.islower() else "upper" if c.isupper() else "sign" for c in text]
    counts, kinds, upper, total, runs = Counter(), Counter(), 0, 0.0, []
    for i, char in enumerate(text):
        total += logs[counts[char] + 1] - logs[counts[char]]
        counts[char] += 1
        kinds[classes[i]] += 1
        upper += char.isupper()
        if i >= window:
            old = text[i - window]
            total -= logs[counts[old]] - logs[counts[old] - 1]
            counts[old] -= 1
            kinds[classes[i - window]] -= 1
            upper -= old.isupper()
        letters = window - kinds["digit"] - kinds["sign"]
        if i + 1 < window or kinds["digit"] == window or not (kinds["digit"] or 0 < upper < letters):
            continue
        group = "letters" if not kinds["digit"] else "hex" if kinds["digit"] + kinds["hex"] == window else "mixed" if 0 < upper < letters else "one case"
        if math.log2(window) - total / window >= LIMITS[group]:
            start = i + 1 - window
            if runs and start <= runs[-1][1]:
                runs[-1] = (runs[-1][0], i + 1)
            else:
                runs.append((start, i + 1))
    return runs


def find_secrets(text: str, hints: tuple[bool, ...] = (True,) * 4, allowed: re.Pattern | None = None) -> list[Span]:
    """Spans of the secrets in ``text``, in code points, by start and then kind."""
    found = []
    if hints[0]:
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if hints[1]:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if hints[2]:
        found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if hints[3]:
        for m in CANDIDATE.finditer(text):
            if not re.search("[A-Za-z]", m[0]):
                continue
            start = m.start()
            for low, high in [*(a.span() for a in (allowed.finditer(m[0]) if allowed else ())), (len(m[0]), len(m[0]))]:
                rest = text[start:m.start() + low]
                found += [Span(start + a, 3, start + b) for a, b in (entropy_runs(rest) if len(rest) >= WINDOW else ())]
                start = m.start() + high
    return sorted(found)


def _spans(texts: pa.Array, allowed: re.Pattern | None) -> list[list[Span]]:
    hints = [pc.match_substring_regex(texts, p).to_pylist() for p in HINTS.values()]
    marked = pc.or_(pc.or_(*map(pa.array, hints[:2])), pc.or_(*map(pa.array, hints[2:]))).to_pylist()
    return [find_secrets(texts[i].as_py(), tuple(h[i] for h in hints), allowed) if marked[i] else [] for i in range(len(texts))]


def _pattern(allow: list[str]) -> re.Pattern | None:
    """Matches the allowed parts of a candidate, which end where it does or at a sign."""
    return re.compile(f"(?<![A-Za-z0-9])(?:{'|'.join(f'(?:{p})' for p in allow)})(?![A-Za-z0-9])") if allow else None


def scan_secrets(docs: DataFrame, allow: list[str] = ALLOWED) -> DataFrame:
    """doc_id and ``secrets``, an array of (kind, start, end), of every row of ``docs``.

    ``start`` and ``end`` count code points, end exclusive. Spans of one kind
    don't overlap; those of different kinds may. Parts between signs that match a
    pattern in ``allow`` are no entropy finds, what surrounds them can be; the known forms always count. Null
    and empty texts hold no secrets.
    """
    pattern = _pattern(allow)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans] for spans in _spans(texts_of(part), pattern)]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(kind))], ["doc_id", "secrets"])

    return map_text_slices(docs.select("doc_id", "text"), make,
                           f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind:string,start:bigint,end:bigint>>")


def _redact(text: str, spans: list[Span]) -> str:
    pieces, done = [], 0
    for start, _, end in spans:
        if start >= done:
            pieces += [text[done:start], PLACEHOLDER]
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def redact_secrets(docs: DataFrame, allow: list[str] = ALLOWED) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by a placeholder; other columns and null texts stay."""
    pattern = _pattern(allow)

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(part)
        place, old = part.schema.get_field_index("text"), part.column("text").to_pylist()
        new = [_redact(t, s) if s else t for t, s in zip(old, _spans(texts, pattern))]
        return part.set_column(place, part.schema.field(place), pa.array(new, part.column("text").type))

    return map_text_slices(docs, make, docs.schema)
